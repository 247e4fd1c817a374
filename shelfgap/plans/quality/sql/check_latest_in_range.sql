-- uses: fact_commodities
SELECT commodity, date, price_usd, CASE
    WHEN NOT isnan(band_low) AND price_usd < band_low THEN 'below'
    WHEN NOT isnan(band_high) AND price_usd > band_high THEN 'above' ELSE 'within' END AS verdict,
    verdict = 'within' AS passed
FROM fact_commodities JOIN commodity_tickers USING (commodity)
WHERE price_usd IS NOT NULL
QUALIFY date = max(date) OVER (PARTITION BY commodity)
