-- uses: current_products, french_entries
WITH source AS (
    SELECT product_id, struct_pack(product_name, brand, category, nutriscore, origin_country) AS attributes, (
        SELECT arg_min(exposure, priority) FROM exposure_rules
        WHERE regexp_matches(lower(coalesce(category, '')), keywords)
    ) AS exposure
    FROM french_entries
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND brand IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY fetched_at DESC, response_id DESC, entry_index DESC) = 1
), target AS (
    SELECT product_id, struct_pack(product_name, brand, category, nutriscore, origin_country) AS attributes, exposure
    FROM current_products
)
SELECT product_id, unnest(coalesce(s.attributes, t.attributes)),
    coalesce(s.exposure, t.exposure) AS primary_commodity_exposure, t.exposure AS previous_exposure, CASE
    WHEN t.product_id IS NULL THEN 'inserted'
    WHEN s.product_id IS NULL THEN 'kept'
    WHEN s.attributes IS NOT DISTINCT FROM t.attributes THEN 'unchanged' ELSE 'updated' END AS outcome
FROM target t FULL JOIN source s USING (product_id)
