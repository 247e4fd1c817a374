-- uses: fact_commodities
WITH compared AS (
    SELECT commodity, date, price_usd, median(price_usd) OVER w AS neighbour_median, count(*) OVER w AS n
    FROM fact_commodities
    WHERE price_usd IS NOT NULL
    WINDOW w AS (PARTITION BY commodity ORDER BY date ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT * EXCLUDE (n), CASE
    WHEN price_usd <= 0 THEN 'not_positive'
    WHEN n < 3 OR neighbour_median <= 0 THEN NULL
    WHEN price_usd >= 10 * neighbour_median THEN 'too_high'
    WHEN 10 * price_usd <= neighbour_median THEN 'too_low' END AS reason
FROM compared
WHERE reason IS NOT NULL
