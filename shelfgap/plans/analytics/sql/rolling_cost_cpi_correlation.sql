-- uses: cost_shelf_points
SELECT p.date, inflation_category, commodity, count(w.x) AS point_count,
    CASE WHEN count(w.x) >= 6 AND count(DISTINCT w.x) > 1 AND count(DISTINCT w.y) > 1
        THEN corr(w.y, w.x) END AS correlation
FROM cost_shelf_points p JOIN cost_shelf_points w USING (inflation_category, commodity)
WHERE datediff('month', w.date, p.date) BETWEEN 0 AND 11
GROUP BY 1, 2, 3
