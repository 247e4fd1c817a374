WITH offences (subject, bad_value) AS (
    SELECT 'price_bars.ticker', ticker FROM price_bars ANTI JOIN commodity_tickers USING (ticker)
    UNION ALL SELECT 'commodity_prices.commodity', commodity
    FROM commodity_prices ANTI JOIN commodity_tickers USING (commodity)
    UNION ALL SELECT 'category_bridge.commodity', commodity
    FROM category_bridge ANTI JOIN commodity_tickers USING (commodity)
    UNION ALL SELECT 'cpi_indices.idbank', idbank FROM cpi_indices ANTI JOIN cpi_series USING (idbank)
    UNION ALL SELECT 'category_bridge.inflation_category', inflation_category
    FROM category_bridge ANTI JOIN cpi_series ON category = inflation_category
    UNION ALL SELECT 'food_products.nutriscore', nutriscore
    FROM food_products WHERE nutriscore NOT IN ('A', 'B', 'C', 'D', 'E')
)
SELECT subject, bad_value, count(*) AS row_count FROM offences GROUP BY ALL
