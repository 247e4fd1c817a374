WITH weekly AS (
    SELECT obs_date AS date, commodity, CASE WHEN isfinite(price_usd) THEN price_usd END AS price_usd
    FROM commodity_prices
    QUALIFY row_number() OVER (PARTITION BY commodity, obs_date ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT *,
    (price_usd - lag(price_usd) OVER w) / nullif(lag(price_usd) OVER w, 0) * 100 AS wow_change_pct,
    (price_usd - lag(price_usd, 52) OVER w) / nullif(lag(price_usd, 52) OVER w, 0) * 100 AS yoy_change_pct,
    avg(price_usd) OVER (w ROWS 12 PRECEDING) AS rolling_13w_avg
FROM weekly
WINDOW w AS (PARTITION BY commodity ORDER BY date)
