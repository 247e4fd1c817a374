-- uses: shown_changes
WITH steps AS (
    SELECT *, lag(risk_level) OVER (PARTITION BY commodity ORDER BY date) AS previous_level FROM shown_changes
), stays AS (
    SELECT *, count(*) FILTER (risk_level IS DISTINCT FROM previous_level)
        OVER (PARTITION BY commodity ORDER BY date) AS stay
    FROM steps
)
SELECT * EXCLUDE (stay), count(*) OVER (PARTITION BY commodity, stay) AS week_count
FROM stays
QUALIFY risk_level IS DISTINCT FROM previous_level
