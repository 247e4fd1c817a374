WITH cells AS (
    SELECT 'commodity_prices' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM commodity_prices)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'cpi_indices', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cpi_indices)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'fx_rates', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fx_rates)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'food_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM food_products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), declared AS (
    SELECT table_name, column_name, data_type = 'DOUBLE' AS is_double
    FROM information_schema.columns
    WHERE table_name IN ('commodity_prices', 'cpi_indices', 'fx_rates', 'food_products')
), typed AS (
    SELECT table_name, column_name, cells.table_name AS present,
        CASE WHEN is_double AND isfinite(try_cast(cell AS DOUBLE)) THEN cell::DOUBLE + 0.0 END AS number,
        if(is_double, number::VARCHAR, cell) AS value
    FROM declared LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, count(present) AS row_count, count(value) AS non_null_count,
    count(DISTINCT value) AS distinct_count, min(number) AS min_value, max(number) AS max_value
FROM typed
GROUP BY ALL
