-- uses: scan_product_json
-- The cleaned entries of products sold in France, with or without a name and brand.
SELECT DISTINCT response_id, entry_index, _id AS product_id, product_name,
    regexp_extract(brands, '^[\s\pZ]*([^,]*?)[\s\pZ]*(,|$)', 1) AS brand,
    regexp_extract(categories, '^[\s\pZ]*([^,]*?)[\s\pZ]*(,|$)', 1) AS category,
    upper(nutriscore_grade) AS nutriscore, if(has_origins, origins, 'Unknown') AS origin_country,
    try_cast(popularity_key AS BIGINT) AS popularity_key, fetched_at
FROM scan_product_json
WHERE list_contains(countries, 'france')
