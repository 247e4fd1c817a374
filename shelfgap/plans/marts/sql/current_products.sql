-- uses: exposed_products
SELECT * FROM exposed_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, row_id DESC) = 1
