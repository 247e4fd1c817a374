WITH steps AS (
    SELECT *, obs_date < lag(obs_date) OVER (PARTITION BY commodity ORDER BY row_id) AS decreases
    FROM (SELECT DISTINCT row_id, commodity, obs_date FROM commodity_prices)
)
SELECT commodity, count(*) AS row_count, count(*) FILTER (decreases) AS decrease_count,
    min(row_id) FILTER (decreases) AS first_bad_row_id, decrease_count = 0 AS passed
FROM steps
GROUP BY commodity
