WITH monthly AS (
    SELECT obs_date AS date, category, CASE WHEN isfinite(cpi_index) THEN cpi_index END AS cpi_index, idbank
    FROM cpi_indices
    QUALIFY row_number() OVER (PARTITION BY category, obs_date ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT *,
    (cpi_index - lag(cpi_index, 12) OVER w) / nullif(lag(cpi_index, 12) OVER w, 0) * 100 AS yoy_inflation_pct,
    (cpi_index - lag(cpi_index) OVER w) / nullif(lag(cpi_index) OVER w, 0) * 100 AS mom_change_pct
FROM monthly
WINDOW w AS (PARTITION BY category ORDER BY date)
