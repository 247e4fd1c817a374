-- uses: fact_commodities
SELECT date_trunc('month', f.date)::DATE AS date, commodity, price_usd, yoy_change_pct
FROM fact_commodities f
QUALIFY f.date = max(f.date) OVER (PARTITION BY commodity, date_trunc('month', f.date))
