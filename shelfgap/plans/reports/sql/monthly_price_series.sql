-- uses: last_valid_prices
SELECT commodity, list(date::VARCHAR ORDER BY date) AS dates, list(price_usd ORDER BY date) AS prices
FROM last_valid_prices
GROUP BY commodity
