-- The price facts as they stood at the start of some past days.
WITH weekly AS (
    SELECT run_date, commodity, obs_date AS date, CASE WHEN isfinite(price_usd) THEN price_usd END AS price
    FROM commodity_prices
    JOIN unnest(['2025-01-01', '2025-04-01', '2025-07-01', '2025-10-01', '2025-11-01']::DATE[]) AS runs (run_date)
        ON fetched_at < run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, commodity, obs_date ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT *, (price - lag(price) OVER w) / nullif(lag(price) OVER w, 0) * 100 AS wow,
    (price - lag(price, 52) OVER w) / nullif(lag(price, 52) OVER w, 0) * 100 AS yoy
FROM weekly
WINDOW w AS (PARTITION BY run_date, commodity ORDER BY date)
