-- uses: scan_price_bars
-- The valid bar fetched last for each listed commodity and date, priced in dollars.
SELECT commodity, date, if(in_cents, close_price / 100, close_price) AS price_usd, fetched_at, row_id
FROM scan_price_bars JOIN commodity_tickers USING (ticker)
WHERE date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
QUALIFY row_number() OVER (PARTITION BY commodity, date ORDER BY fetched_at DESC, row_id DESC) = 1
