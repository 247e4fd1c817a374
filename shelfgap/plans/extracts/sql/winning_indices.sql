-- uses: index_items
-- The newest observation of each series and date. Among those of one category and date, preference 1 is taken.
WITH winners AS (
    SELECT * FROM index_items
    WHERE outcome = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY idbank, date ORDER BY fetched_at DESC, response_id DESC, cpi_index) = 1
)
SELECT date, cpi_index, category, idbank, row_number() OVER (
    PARTITION BY category, date ORDER BY fetched_at DESC, response_id DESC, cpi_index, idbank) AS preference
FROM winners
