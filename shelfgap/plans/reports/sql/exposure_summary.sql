-- uses: exposed_products
SELECT exposure AS commodity, sum(n)::BIGINT AS product_count,
    array_to_string(list(brand ORDER BY first_row_id)[:5], ', ') AS sample_brands
FROM (SELECT exposure, brand, count(*) AS n, min(row_id) AS first_row_id FROM exposed_products GROUP BY ALL)
GROUP BY exposure
