-- uses: fact_fx
SELECT fx_eur_usd AS latest,
    (fx_eur_usd - lag(fx_eur_usd, 3) OVER w) / nullif(lag(fx_eur_usd, 3) OVER w, 0) * 100 AS change_3m_pct
FROM fact_fx
WINDOW w AS (ORDER BY date)
ORDER BY date DESC
LIMIT 1
