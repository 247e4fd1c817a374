-- uses: dim_date, dim_product, category_pressure, momentum
SELECT 'dim_date' AS table_name, count(*) AS row_count, count(month_name) AS filled_count,
    min(date) AS first_date, max(date) AS last_date
FROM dim_date
UNION ALL SELECT 'dim_product', count(*), count(category), NULL, NULL FROM dim_product
UNION ALL SELECT 'fact_commodities', count(*), count(yoy_change_pct), min(date), max(date) FROM fact_commodities
UNION ALL SELECT 'fact_inflation', count(*), count(yoy_inflation_pct), min(date), max(date) FROM fact_inflation
UNION ALL SELECT 'fact_fx', count(*), count(yoy_change_pct), min(date), max(date) FROM fact_fx
UNION ALL SELECT 'mart_momentum', count(*), count(change_12w_pct), min(date), max(date) FROM momentum
UNION ALL SELECT 'mart_category_pressure', count(*), count(commodity_yoy_pct), min(date), max(date)
FROM category_pressure
