-- uses: fact_commodities, ingest_prices
SELECT commodity, date, coalesce(s.price_usd, t.price_usd) AS price_usd, t.price_usd AS previous_price_usd, CASE
    WHEN t.date IS NULL THEN 'inserted'
    WHEN s.date IS NULL THEN 'kept'
    WHEN s.price_usd = t.price_usd THEN 'unchanged' ELSE 'updated' END AS outcome
FROM fact_commodities t FULL JOIN ingest_prices s USING (commodity, date)
