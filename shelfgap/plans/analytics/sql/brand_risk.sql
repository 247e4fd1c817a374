-- uses: risk_table
WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY brand, exposure) AS frequency
    FROM exposed_products JOIN risk_table ON commodity = exposure
)
SELECT brand, count(*) AS product_count,
    count(*) FILTER (risk_level = 'Critical') AS critical_count,
    count(*) FILTER (risk_level = 'High') AS high_count,
    count(*) FILTER (risk_level = 'Moderate') AS moderate_count,
    count(*) FILTER (risk_level = 'Low') AS low_count,
    avg(commodity_yoy_pct) AS mean_yoy_pct,
    first(exposure ORDER BY frequency DESC, exposure) FILTER (exposure <> 'Other') AS top_exposure
FROM rated
GROUP BY brand
