-- Every data line of the successful CSV responses, with its day and rate where they are readable.
WITH lines AS (
    SELECT response_id, fetched_at, list_filter(regexp_split_to_array(payload, '\r?\n'), lambda l: l <> '') AS lines
    FROM fx_responses
    WHERE http_status = 200
), cells AS (
    SELECT response_id, fetched_at, list_transform(lines, lambda line: list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda cell: trim(cell, '"'))) AS cells
    FROM lines
), records AS (
    SELECT response_id, fetched_at, cells[1] AS header, unnest(cells[2:]) AS record,
        generate_subscripts(cells[2:], 1) - 1 AS line_index
    FROM cells
)
SELECT response_id, fetched_at, line_index,
    record[list_position(header, 'TIME_PERIOD')] AS period,
    record[list_position(header, 'OBS_VALUE')] AS value,
    CASE WHEN regexp_full_match(period, '\d{4}-\d\d-\d\d') THEN try_cast(period AS DATE) END AS date,
    CASE WHEN isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS fx_eur_usd
FROM records
