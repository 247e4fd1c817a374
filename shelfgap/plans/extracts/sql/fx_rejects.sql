-- uses: scan_fx_csv
SELECT response_id, CASE
    WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
    WHEN line_index IS NULL THEN 'no_data'
    WHEN period IS NULL OR value IS NULL THEN 'missing_field'
    WHEN date IS NULL THEN 'bad_period'
    WHEN fx_eur_usd IS NULL THEN 'bad_value'
    WHEN date NOT BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' THEN 'out_of_range'
    ELSE 'accepted' END AS outcome, count(*) AS item_count
FROM (SELECT DISTINCT response_id, http_status FROM fx_responses)
LEFT JOIN (SELECT DISTINCT * FROM scan_fx_csv) USING (response_id)
GROUP BY ALL
