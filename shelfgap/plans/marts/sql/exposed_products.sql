-- uses: exposure_rules
SELECT *, (
    SELECT arg_min(exposure, priority) FROM exposure_rules
    WHERE regexp_matches(lower(coalesce(category, '')), keywords)
) AS exposure
FROM food_products
WHERE product_id IS NOT NULL
