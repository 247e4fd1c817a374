-- uses: fact_commodities
WITH based AS (
    SELECT *, lag(date, 52) OVER (PARTITION BY commodity ORDER BY date) AS base_date FROM fact_commodities
)
SELECT b.commodity, b.date, base_date, b.date - base_date - 364 AS drift_days, b.yoy_change_pct,
    (b.price_usd - t.price_usd) / nullif(t.price_usd, 0) * 100 AS calendar_yoy_pct
FROM based b LEFT JOIN fact_commodities t ON t.commodity = b.commodity AND t.date = b.date - 364
WHERE base_date <> b.date - 364
