-- uses: current_products
SELECT brand, exposure, count(*) AS product_count FROM current_products GROUP BY ALL
