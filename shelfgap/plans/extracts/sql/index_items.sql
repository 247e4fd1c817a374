-- Every observation, or failed response, with its outcome. Lacking an XML parser, this takes a body to be
-- well formed if it closes its root element.
WITH bodies AS (
    SELECT DISTINCT response_id, fetched_at, payload, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN regexp_matches(payload, '</(\w+:)?StructureSpecificData>\s*$') IS NOT TRUE THEN 'malformed'
        WHEN NOT regexp_matches(payload, '<(\w+:)?Obs[ /]') THEN 'no_data' END AS failure
    FROM cpi_responses
), series AS (
    SELECT response_id, fetched_at, unnest(regexp_split_to_array(payload, '<(\w+:)?Series')[2:]) AS text
    FROM bodies
    WHERE failure IS NULL
), tags AS (
    SELECT response_id, fetched_at, regexp_extract_all(text, '^[^>]* IDBANK="([^"]*)"', 1)[1] AS idbank,
        unnest(regexp_extract_all(text, '<(\w+:)?Obs[ /][^>]*>')) AS tag
    FROM series
), observations AS (
    SELECT response_id, fetched_at, idbank,
        regexp_extract_all(tag, ' TIME_PERIOD="([^"]*)"', 1)[1] AS period,
        regexp_extract_all(tag, ' OBS_VALUE="([^"]*)"', 1)[1] AS value,
        CASE WHEN regexp_full_match(period, '\d{4}-\d\d(-\d\d)?')
            THEN try_cast(left(period || '-01', 10) AS DATE) END AS date,
        CASE WHEN isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS cpi_index
    FROM tags
)
SELECT observations.*, category, CASE
    WHEN category IS NULL THEN 'unknown_series'
    WHEN date IS NULL THEN 'bad_period'
    WHEN cpi_index IS NULL THEN 'bad_value'
    WHEN date NOT BETWEEN DATE '2020-01-01' AND DATE '2025-12-31' THEN 'out_of_range'
    ELSE 'accepted' END AS outcome
FROM observations LEFT JOIN cpi_series USING (idbank)
UNION ALL BY NAME
SELECT response_id, fetched_at, failure AS outcome FROM bodies WHERE failure IS NOT NULL
