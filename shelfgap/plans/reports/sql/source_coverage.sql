-- uses: fact_commodities, fact_inflation, fact_fx
SELECT (SELECT max(date) FROM fact_commodities WHERE yoy_change_pct IS NOT NULL) AS commodities_as_of,
    (SELECT max(date) FROM fact_inflation WHERE yoy_inflation_pct IS NOT NULL) AS inflation_as_of,
    max(date) AS fx_as_of, count(*) AS fx_points
FROM fact_fx
