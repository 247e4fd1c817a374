-- uses: fact_commodities, fact_inflation, fact_fx
WITH candidates AS (
    SELECT 'fx' AS kind, 'EUR / USD' AS label, date, fx_eur_usd AS latest_value, yoy_change_pct AS yoy_pct
    FROM fact_fx
    UNION ALL
    SELECT 'cpi', 'France CPI (All Items)', date, cpi_index, yoy_inflation_pct
    FROM fact_inflation WHERE category = 'All Items' AND yoy_inflation_pct IS NOT NULL
    UNION ALL
    SELECT 'commodity', commodity || ' (USD)', date, price_usd, yoy_change_pct
    FROM fact_commodities WHERE price_usd IS NOT NULL
)
SELECT *, CASE WHEN yoy_pct > 0 THEN 'up' WHEN yoy_pct <= 0 THEN 'down' END AS direction,
    if(kind = 'fx',
        printf('%.4f', round_even(round(latest_value * 1e9) / 1e5, 0) / 1e4 + 0.0),
        printf('%.1f', round_even(round(latest_value * 1e9) / 1e8, 0) / 10 + 0.0)) AS value_text,
    printf('%.1f', round_even(round(abs(yoy_pct) * 1e9) / 1e8, 0) / 10) AS change_text
FROM candidates
QUALIFY date = max(date) OVER (PARTITION BY kind, label)
