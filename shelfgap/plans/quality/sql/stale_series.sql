WITH fetches (kind, label, obs_date, value, fetched_at) AS (
    SELECT 'commodity', commodity, obs_date, price_usd, fetched_at FROM commodity_prices
    UNION ALL
    SELECT 'category', category, obs_date, cpi_index, fetched_at FROM cpi_indices
)
SELECT kind, label, max(obs_date) FILTER (isfinite(value)) AS last_date, DATE '2025-12-31' - last_date AS age_days,
    max(fetched_at) AS last_fetched_at
FROM fetches
GROUP BY kind, label
HAVING (age_days <= if(kind = 'commodity', 56, 120)) IS NOT TRUE
