-- uses: exposed_products
WITH fetches AS (
    SELECT *, struct_pack(product_name, brand, category, nutriscore, origin_country) AS attributes
    FROM exposed_products
    QUALIFY row_number() OVER (PARTITION BY product_id, fetched_at ORDER BY row_id DESC) = 1
), starts AS (
    SELECT * FROM fetches
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY product_id ORDER BY fetched_at)
)
SELECT product_id, attributes.*, exposure AS primary_commodity_exposure, row_number() OVER w AS version_no,
    fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY product_id ORDER BY fetched_at)
