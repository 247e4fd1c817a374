-- uses: index_items
-- The join repeats the items of a response that was delivered twice.
SELECT response_id, fetched_at, idbank, period, value, date, cpi_index
FROM index_items JOIN (SELECT response_id FROM cpi_responses) USING (response_id)
WHERE outcome NOT IN ('http_error', 'malformed', 'no_data')
