-- uses: category_pressure
SELECT row_number() OVER (ORDER BY date, commodity) AS point_no, inflation_category, date, commodity,
    commodity_yoy_pct, yoy_inflation_pct, cost_squeeze_score
FROM category_pressure
WHERE inflation_category = (SELECT min(inflation_category) FROM category_pressure)
