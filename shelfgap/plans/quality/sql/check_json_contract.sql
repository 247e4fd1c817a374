WITH pages AS (
    SELECT DISTINCT response_id, if(json_valid(payload), payload, 'null') AS page
    FROM product_responses
    WHERE http_status = 200
), found AS (
    SELECT response_id, json_type(page) = 'OBJECT' AS well_formed, json_keys(page) AS page_keys,
        list_transform(list_filter(json_extract(page, '$.products[*]'), lambda p: json_type(p) = 'OBJECT'),
            lambda p: list_filter(['_id', 'product_name', 'brands'], lambda k: NOT json_exists(p, k))) AS lacking
    FROM pages
)
SELECT response_id, well_formed,
    list_sort(list_filter(['count', 'page', 'products'], lambda k: NOT list_contains(page_keys, k))
        || list_transform(list_distinct(flatten(lacking)), lambda k: 'products.' || k)) AS missing_keys,
    len(lacking) AS product_count, len(list_filter(lacking, lambda keys: len(keys) > 0)) AS incomplete_count,
    len(missing_keys) = 0 AS passed
FROM found
