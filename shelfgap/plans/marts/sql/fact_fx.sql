WITH monthly AS (
    SELECT date_trunc('month', obs_date)::DATE AS date, avg(fx_eur_usd) AS fx_eur_usd
    FROM fx_rates
    WHERE isfinite(fx_eur_usd)
    GROUP BY 1
)
SELECT *, (fx_eur_usd - lag(fx_eur_usd, 12) OVER w) / nullif(lag(fx_eur_usd, 12) OVER w, 0) * 100 AS yoy_change_pct
FROM monthly
WINDOW w AS (ORDER BY date)
