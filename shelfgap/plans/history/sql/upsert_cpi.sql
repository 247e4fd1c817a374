-- uses: ingest_cpi
WITH target AS (
    SELECT idbank, obs_date AS date, category, CASE WHEN isfinite(cpi_index) THEN cpi_index END AS previous_index
    FROM cpi_indices
    QUALIFY row_number() OVER (PARTITION BY idbank, obs_date ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT idbank, date, s.category, s.cpi_index, previous_index, if(t.date IS NULL, 'inserted', 'updated') AS outcome
FROM ingest_cpi s LEFT JOIN target t USING (idbank, date)
WHERE s.cpi_index IS DISTINCT FROM previous_index OR s.category IS DISTINCT FROM t.category
