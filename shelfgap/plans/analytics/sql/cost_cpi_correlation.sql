-- uses: cost_shelf_points
SELECT inflation_category, commodity, count(x) AS point_count,
    CASE WHEN count(x) >= 12 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
    CASE WHEN count(x) >= 12 AND count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(x) >= 12 AND count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
FROM cost_shelf_points
GROUP BY inflation_category, commodity
