-- Starts from the commodities with no earlier name one step away, and follows the links outwards.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.commodity AS here, b.commodity AS there
    FROM category_bridge a JOIN category_bridge b USING (inflation_category)
), reached (origin, commodity) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = commodity WHERE there > origin
), groups AS (
    SELECT commodity, min(origin) AS group_label FROM reached GROUP BY commodity
), members AS (
    SELECT 'commodity' AS kind, commodity AS label, group_label FROM groups
    UNION
    SELECT 'category', inflation_category, group_label FROM category_bridge JOIN groups USING (commodity)
)
SELECT *, count(*) FILTER (kind = 'category') OVER w AS category_count,
    count(*) FILTER (kind = 'commodity') OVER w AS commodity_count
FROM members
WINDOW w AS (PARTITION BY group_label)
