-- uses: category_pressure
SELECT inflation_category, commodity,
    dense_rank() OVER (ORDER BY inflation_category) - 1 AS y_index,
    dense_rank() OVER (ORDER BY commodity) - 1 AS x_index,
    count(*) AS month_count, avg(cost_squeeze_score) AS mean_score
FROM category_pressure
GROUP BY inflation_category, commodity
