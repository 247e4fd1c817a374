-- uses: ingest_cpi
SELECT idbank, category, row_number() OVER w AS observation_count, date, cpi_index,
    (cpi_index - lag(cpi_index) OVER w) / nullif(lag(cpi_index) OVER w, 0) * 100 AS mom_change_pct,
    (cpi_index - lag(cpi_index, 12) OVER w) / nullif(lag(cpi_index, 12) OVER w, 0) * 100 AS yoy_inflation_pct
FROM ingest_cpi
WINDOW w AS (PARTITION BY idbank ORDER BY date)
QUALIFY lead(date) OVER w IS NULL
