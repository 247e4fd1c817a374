-- uses: cost_shelf_points
SELECT inflation_category, commodity, count(date) AS month_count, count(date) - count(x) AS assumed_count, CASE
    WHEN inflation_category NOT IN (SELECT category FROM cpi_indices) THEN 'unknown_category'
    WHEN commodity NOT IN (SELECT commodity FROM commodity_prices) THEN 'unknown_commodity'
    WHEN count(date) = 0 THEN 'no_common_month'
    WHEN count(x) = 0 THEN 'only_assumed' ELSE 'scored' END AS status
FROM (SELECT DISTINCT * FROM category_bridge) LEFT JOIN cost_shelf_points USING (inflation_category, commodity)
GROUP BY inflation_category, commodity
