-- uses: dated_bars
SELECT ticker, date, close_price, fetched_at, row_id FROM dated_bars WHERE isfinite(close_price) AND date IS NOT NULL
