-- uses: category_pressure
-- Every month of every pair, with the cost change x and the inflation y where both are known.
SELECT date, inflation_category, commodity, cost_squeeze_score AS score,
    CASE WHEN yoy_inflation_pct IS NOT NULL THEN commodity_yoy_pct END AS x,
    CASE WHEN commodity_yoy_pct IS NOT NULL THEN yoy_inflation_pct END AS y
FROM category_pressure
