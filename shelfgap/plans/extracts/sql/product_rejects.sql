-- uses: scan_product_json
SELECT response_id, CASE
    WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
    WHEN NOT is_object THEN 'malformed'
    WHEN entry_index IS NULL THEN 'no_data'
    WHEN list_contains(countries, 'france') IS NOT TRUE THEN 'other_country'
    WHEN product_name IS NULL THEN 'no_name'
    WHEN brands IS NULL THEN 'no_brand'
    ELSE 'accepted' END AS outcome, count(*) AS item_count
FROM (
    SELECT DISTINCT response_id, http_status,
        json_type(if(json_valid(payload), payload, 'null')) = 'OBJECT' AS is_object
    FROM product_responses
)
LEFT JOIN (SELECT DISTINCT * FROM scan_product_json) USING (response_id)
GROUP BY ALL
