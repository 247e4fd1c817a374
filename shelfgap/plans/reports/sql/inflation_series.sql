-- uses: fact_inflation
SELECT category, list(date::VARCHAR ORDER BY date) AS dates, list(yoy_inflation_pct ORDER BY date) AS yoy_values
FROM fact_inflation
WHERE yoy_inflation_pct IS NOT NULL
GROUP BY category
