WITH versions AS (
    SELECT DISTINCT category, obs_date, fetched_at, row_id, CASE WHEN isfinite(cpi_index) THEN cpi_index END AS level
    FROM cpi_indices
), steps AS (
    SELECT *, row_number() OVER w AS n, n > 1 AND level IS DISTINCT FROM lag(level) OVER w AS revises
    FROM versions
    WINDOW w AS (PARTITION BY category, obs_date ORDER BY fetched_at, row_id)
)
SELECT category, obs_date AS date, count(*) AS version_count, count(*) FILTER (revises) AS revision_count,
    arg_min_null(level, n) AS first_index, arg_max_null(level, n) AS final_index,
    (final_index - first_index) / nullif(first_index, 0) * 100 AS revision_pct,
    max(fetched_at) FILTER (revises) AS last_revised_at
FROM steps
GROUP BY category, obs_date
HAVING bool_or(revises)
