-- uses: fact_commodities
SELECT commodity, date_trunc('month', f.date)::DATE AS date, arg_max(price_usd, f.date) AS price_usd
FROM fact_commodities f
WHERE price_usd IS NOT NULL
GROUP BY 1, 2
