-- uses: last_valid_prices
SELECT *, first(date) OVER w AS base_date, price_usd / nullif(first(price_usd) OVER w, 0) * 100 AS price_index
FROM last_valid_prices
WINDOW w AS (PARTITION BY commodity ORDER BY date)
