-- uses: current_products, month_end_prices, fact_inflation
SELECT brand, m.date, count(*) AS covered_products, avg(yoy_change_pct) AS cost_yoy_pct,
    cost_yoy_pct - coalesce(max(yoy_inflation_pct), 0) AS squeeze_score
FROM current_products
JOIN month_end_prices m ON commodity = exposure
LEFT JOIN fact_inflation i ON i.date = m.date AND i.category = 'Food Products'
WHERE exposure <> 'Other' AND yoy_change_pct IS NOT NULL
GROUP BY brand, m.date
