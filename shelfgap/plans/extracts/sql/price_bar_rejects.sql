-- uses: dated_bars
SELECT ticker, CASE
    WHEN ticker NOT IN (SELECT ticker FROM commodity_tickers) THEN 'unknown_ticker'
    WHEN date IS NULL THEN 'bad_time'
    WHEN isfinite(close_price) IS NOT TRUE THEN 'bad_close'
    WHEN date NOT BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' THEN 'out_of_range'
    ELSE 'accepted' END AS outcome, count(DISTINCT row_id) AS item_count
FROM dated_bars
GROUP BY ALL
