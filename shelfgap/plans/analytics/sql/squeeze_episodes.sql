-- uses: cost_shelf_points
WITH marked AS (
    SELECT *, lead(date) OVER w IS NULL AS is_newest,
        (lag(score) OVER w > 0 AND lag(date) OVER w = date - INTERVAL 1 MONTH) IS NOT TRUE AS starts
    FROM cost_shelf_points
    WINDOW w AS (PARTITION BY inflation_category, commodity ORDER BY date)
), squeezed AS (
    SELECT *, max(date) FILTER (starts) OVER (PARTITION BY inflation_category, commodity ORDER BY date) AS start_date
    FROM marked
    WHERE score > 0
)
SELECT inflation_category, commodity, start_date, max(date) AS end_date, count(*) AS month_count,
    max(score) AS peak_score, first(date ORDER BY score DESC, date) AS peak_date, avg(score) AS mean_score,
    bool_or(is_newest) AS ongoing
FROM squeezed
GROUP BY 1, 2, 3
