-- uses: cost_shelf_points
SELECT commodity, date, count(*) AS category_count, count(*) FILTER (score > 0) AS squeezed_count,
    avg(score) AS mean_score, max(score) AS worst_score,
    first(inflation_category ORDER BY score DESC, inflation_category) AS worst_category
FROM cost_shelf_points
WHERE x IS NOT NULL
GROUP BY commodity, date
