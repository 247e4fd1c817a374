SELECT commodity, fetched_at::DATE AS alert_date, count(DISTINCT row_id) AS breach_count,
    min(price_usd) AS min_price_usd, max(price_usd) AS max_price_usd, min(fetched_at) AS first_seen_at
FROM commodity_prices JOIN commodity_tickers USING (commodity)
WHERE isfinite(price_usd)
    AND (NOT isnan(band_low) AND price_usd < band_low OR NOT isnan(band_high) AND price_usd > band_high)
GROUP BY 1, 2
