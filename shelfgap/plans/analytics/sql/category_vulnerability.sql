-- uses: cost_shelf_points
WITH months AS (
    SELECT * FROM cost_shelf_points
    WHERE x IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inflation_category, date ORDER BY score DESC, commodity) = 1
), categories AS (
    SELECT inflation_category, count(*) AS month_count, count(*) FILTER (score > 0) AS squeezed_months,
        squeezed_months / month_count AS squeezed_share, avg(score) AS mean_score, max(score) AS worst_score,
        first(commodity ORDER BY score DESC, commodity) AS worst_commodity
    FROM months
    GROUP BY inflation_category
)
SELECT *,
    row_number() OVER (ORDER BY squeezed_share DESC, worst_score DESC, inflation_category) AS vulnerability_rank
FROM categories
