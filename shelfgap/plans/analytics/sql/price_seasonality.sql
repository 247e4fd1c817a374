-- uses: fact_commodities
WITH months AS (
    SELECT commodity, date_trunc('month', date) AS first_day, arg_max(price_usd, date) AS price
    FROM fact_commodities
    WHERE price_usd > 0
    GROUP BY ALL
)
SELECT commodity, month(p.first_day) AS month, count(*) AS year_count,
    count(*) FILTER (p.price > q.price) AS rise_count, median((p.price - q.price) / q.price * 100) AS median_change_pct
FROM months p JOIN months q USING (commodity)
WHERE q.first_day = p.first_day - INTERVAL 1 MONTH
GROUP BY 1, 2
