-- uses: fact_commodities
WITH points AS (
    SELECT c.commodity, b.commodity AS benchmark, b.wow_change_pct AS x, c.wow_change_pct AS y
    FROM fact_commodities c JOIN fact_commodities b USING (date)
    WHERE b.commodity IN ('Cocoa', 'Coffee', 'Sugar', 'Wheat') AND c.commodity <> b.commodity
)
SELECT commodity, benchmark, count(*) AS point_count,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta
FROM points
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY commodity, benchmark
HAVING count(*) >= 26
