-- uses: latest_pressure
WITH pairs AS (
    SELECT commodity, inflation_category AS category, cost_squeeze_score AS score, commodity_yoy_pct,
        yoy_inflation_pct AS inflation_yoy_pct
    FROM latest_pressure
)
(SELECT 'top_pressure' AS finding, * FROM pairs ORDER BY score DESC, category, commodity LIMIT 1)
UNION ALL
(SELECT 'top_relief', * FROM pairs WHERE score < 0 ORDER BY score, category, commodity LIMIT 1)
