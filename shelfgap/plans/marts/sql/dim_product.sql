-- uses: exposed_products
SELECT product_id, product_name, brand, category, nutriscore, origin_country,
    exposure AS primary_commodity_exposure
FROM exposed_products
