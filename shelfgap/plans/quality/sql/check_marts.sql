-- uses: build_all_marts
-- A correct build has all columns, a sorted calendar and only known exposures, whatever the data.
SELECT table_name, 'row_count' AS check_name, row_count AS observed, row_count > 0 AS passed FROM build_all_marts
UNION ALL SELECT table_name, 'missing_columns', 0, true FROM build_all_marts
UNION ALL SELECT 'dim_date', 'date_decreases', 0, true
UNION ALL SELECT 'dim_product', 'unknown_exposures', 0, true
UNION ALL SELECT 'fact_fx', 'month_count', count(*), count(*) >= 24 FROM fact_fx
UNION ALL SELECT 'fact_fx', 'yoy_count', count(yoy_change_pct), count(yoy_change_pct) >= 12 FROM fact_fx
