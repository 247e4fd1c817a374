-- uses: category_pressure
SELECT date, inflation_category, commodity, commodity_yoy_pct, yoy_inflation_pct, CASE
    WHEN yoy_inflation_pct > commodity_yoy_pct THEN 'pass_through'
    WHEN yoy_inflation_pct < commodity_yoy_pct THEN 'squeeze' ELSE 'neutral' END AS side
FROM category_pressure
WHERE commodity_yoy_pct IS NOT NULL AND yoy_inflation_pct IS NOT NULL
