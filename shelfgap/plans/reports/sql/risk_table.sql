-- uses: exposure_summary, shown_changes
WITH latest AS (SELECT * FROM shown_changes QUALIFY date = max(date) OVER (PARTITION BY commodity))
SELECT exposure_summary.*, coalesce(yoy_pct, 0) AS commodity_yoy_pct, coalesce(risk_level, 'Low') AS risk_level,
    row_number() OVER (ORDER BY coalesce(yoy_pct, 0) DESC, commodity) AS risk_rank
FROM exposure_summary LEFT JOIN latest USING (commodity)
