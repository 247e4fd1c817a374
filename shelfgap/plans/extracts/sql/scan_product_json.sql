WITH pages AS (
    SELECT response_id, fetched_at,
        json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.products[*]') AS products
    FROM product_responses
    WHERE http_status = 200
), entries AS (
    SELECT response_id, fetched_at, generate_subscripts(products, 1) - 1 AS entry_index, unnest(products) AS p
    FROM pages
)
SELECT response_id, fetched_at, entry_index, p ->> '_id' AS _id, p ->> 'product_name' AS product_name,
    p ->> 'brands' AS brands, p ->> 'categories' AS categories, p ->> 'nutriscore_grade' AS nutriscore_grade,
    p ->> 'origins' AS origins,
    CASE WHEN json_type(p, 'countries') = 'ARRAY' THEN json_extract_string(p, '$.countries[*]') END AS countries,
    p ->> 'popularity_key' AS popularity_key, list_contains(json_keys(p), 'origins') AS has_origins
FROM entries
WHERE json_type(p) = 'OBJECT'
