WITH responses AS (
    SELECT 'fx' AS feed, * FROM fx_responses
    UNION SELECT 'cpi', * FROM cpi_responses
    UNION SELECT 'product', * FROM product_responses
)
SELECT feed, fetched_at::DATE AS fetch_date, count(*) AS response_count,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_count,
    count(*) FILTER (http_status = 200 AND coalesce(payload, '') = '') AS empty_count,
    max(fetched_at) FILTER (http_status = 200 AND payload <> '') AS last_success_at,
    last_success_at IS NULL AS outage
FROM responses
GROUP BY 1, 2
