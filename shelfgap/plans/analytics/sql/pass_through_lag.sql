-- uses: category_pressure
WITH matches AS (
    SELECT inflation_category, commodity, datediff('month', cost.date, shelf.date) AS lag_months,
        cost.commodity_yoy_pct AS x, shelf.yoy_inflation_pct AS y
    FROM category_pressure shelf JOIN category_pressure cost USING (inflation_category, commodity)
)
SELECT inflation_category, commodity, lag_months, count(*) AS point_count, corr(y, x) AS correlation,
    regr_slope(y, x) AS slope
FROM matches
WHERE lag_months BETWEEN 0 AND 12 AND x IS NOT NULL AND y IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 12 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
QUALIFY row_number() OVER (
    PARTITION BY inflation_category, commodity ORDER BY round(corr(y, x), 9) DESC, lag_months) = 1
