-- The statement could not run if a column were missing, so that count is 0.
WITH checks (table_name, check_name, observed) AS (
    SELECT unnest(['commodity_prices', 'cpi_indices', 'fx_rates', 'food_products']), 'missing_columns', 0::DOUBLE
    UNION ALL SELECT 'commodity_prices', 'row_count', count(*) FROM commodity_prices
    UNION ALL SELECT 'cpi_indices', 'row_count', count(*) FROM cpi_indices
    UNION ALL SELECT 'fx_rates', 'row_count', count(*) FROM fx_rates
    UNION ALL SELECT 'food_products', 'row_count', count(*) FROM food_products
    UNION ALL SELECT 'commodity_prices', 'min_value', min(price_usd) FROM commodity_prices WHERE isfinite(price_usd)
    UNION ALL SELECT 'cpi_indices', 'min_value', min(cpi_index) FROM cpi_indices WHERE isfinite(cpi_index)
    UNION ALL SELECT 'fx_rates', 'min_value', min(fx_eur_usd) FROM fx_rates WHERE isfinite(fx_eur_usd)
    UNION ALL SELECT 'commodity_prices', 'required_commodities', count(DISTINCT commodity)
    FROM commodity_prices WHERE commodity IN ('Cocoa', 'Coffee', 'Sugar', 'Wheat')
    UNION ALL SELECT 'cpi_indices', 'category_count', count(DISTINCT category) FROM cpi_indices
    UNION ALL SELECT 'fx_rates', 'latest_rate', arg_max(fx_eur_usd, obs_date) FROM fx_rates WHERE isfinite(fx_eur_usd)
)
SELECT *, CASE check_name
    WHEN 'missing_columns' THEN observed = 0
    WHEN 'required_commodities' THEN observed = 4
    WHEN 'category_count' THEN observed >= 5
    WHEN 'latest_rate' THEN observed BETWEEN 0.85 AND 1.30
    ELSE observed > 0 END IS TRUE AS passed
FROM checks
