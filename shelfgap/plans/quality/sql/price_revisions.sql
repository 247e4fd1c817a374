WITH versions AS (
    SELECT DISTINCT commodity, obs_date, fetched_at, row_id, CASE WHEN isfinite(price_usd) THEN price_usd END AS price
    FROM commodity_prices
), steps AS (
    SELECT *, row_number() OVER w AS n, n > 1 AND price IS DISTINCT FROM lag(price) OVER w AS revises
    FROM versions
    WINDOW w AS (PARTITION BY commodity, obs_date ORDER BY fetched_at, row_id)
)
SELECT commodity, obs_date AS date, count(*) AS version_count, count(*) FILTER (revises) AS revision_count,
    arg_min_null(price, n) AS first_price, arg_max_null(price, n) AS final_price,
    (final_price - first_price) / nullif(first_price, 0) * 100 AS revision_pct,
    max(fetched_at) FILTER (revises) AS last_revised_at
FROM steps
GROUP BY commodity, obs_date
HAVING bool_or(revises)
