-- uses: current_products
WITH products AS (
    SELECT brand, exposure AS e, coalesce(nutriscore, '(none)') AS n, coalesce(origin_country, '(none)') AS o
    FROM current_products
)
SELECT grouping(e, n, o) AS total_level, coalesce(e, '(all)') AS exposure, coalesce(n, '(all)') AS nutriscore,
    coalesce(o, '(all)') AS origin_country, count(*) AS product_count, count(DISTINCT brand) AS brand_count
FROM products
GROUP BY CUBE (e, n, o)
HAVING count(*) > 0
