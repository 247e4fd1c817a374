-- uses: fact_commodities
SELECT strftime(date, '%Y-%m') AS month, commodity, sum(yoy_change_pct) AS yoy_sum, count(*) AS week_count
FROM fact_commodities
WHERE yoy_change_pct IS NOT NULL
GROUP BY ALL
