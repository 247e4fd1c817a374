-- uses: fact_commodities, fact_inflation
WITH changes AS (
    SELECT 'commodity' AS kind, commodity AS label, date, yoy_change_pct AS yoy_pct FROM fact_commodities
    UNION ALL
    SELECT 'category', category, date, yoy_inflation_pct FROM fact_inflation
), latest AS (
    SELECT * FROM changes WHERE yoy_pct IS NOT NULL QUALIFY date = max(date) OVER (PARTITION BY kind, label)
)
SELECT *, if(yoy_pct > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY kind ORDER BY yoy_pct, label) AS yoy_rank
FROM latest
