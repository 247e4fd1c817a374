-- uses: dim_date, dim_product, category_pressure, momentum, past_price_facts
WITH old_prices AS (
    SELECT * FROM past_price_facts WHERE run_date = DATE '2025-11-01'
), old_indices AS (
    SELECT DISTINCT category AS inflation_category, obs_date AS date FROM cpi_indices WHERE fetched_at < '2025-11-01'
), old_months AS (
    SELECT commodity, date_trunc('month', p.date)::DATE AS date FROM old_prices p
    GROUP BY ALL HAVING arg_max_null(price, p.date) IS NOT NULL
), old_rows (table_name, date) AS (
    SELECT 'dim_date', date FROM (SELECT date FROM old_prices UNION SELECT date FROM old_indices)
    UNION ALL SELECT 'dim_product', NULL FROM food_products WHERE product_id IS NOT NULL AND fetched_at < '2025-11-01'
    UNION ALL SELECT 'fact_commodities', date FROM old_prices
    UNION ALL SELECT 'fact_inflation', date FROM old_indices
    UNION ALL SELECT DISTINCT 'fact_fx', date_trunc('month', obs_date)::DATE
        FROM fx_rates WHERE isfinite(fx_eur_usd) AND obs_date < '2025-11-01'
    UNION ALL SELECT 'mart_momentum', date
        FROM old_prices QUALIFY row_number() OVER (PARTITION BY commodity ORDER BY date DESC) <= 16
    UNION ALL SELECT 'mart_category_pressure', date FROM (SELECT DISTINCT * FROM category_bridge)
        JOIN old_indices USING (inflation_category) JOIN old_months USING (commodity, date)
), new_rows (table_name, date, place) AS (
    SELECT 'dim_date', date, row_number() OVER (ORDER BY date) FROM dim_date
    UNION ALL SELECT 'dim_product', NULL, row_number() OVER () FROM dim_product
    UNION ALL SELECT 'fact_commodities', date, row_number() OVER (ORDER BY commodity, date) FROM fact_commodities
    UNION ALL SELECT 'fact_inflation', date, row_number() OVER (ORDER BY category, date) FROM fact_inflation
    UNION ALL SELECT 'fact_fx', date, row_number() OVER (ORDER BY date) FROM fact_fx
    UNION ALL SELECT 'mart_momentum', date, row_number() OVER (ORDER BY commodity, date) FROM momentum
    UNION ALL SELECT 'mart_category_pressure', date, row_number() OVER (ORDER BY date) FROM category_pressure
)
SELECT table_name, coalesce(strftime(date, '%Y-%m'), '(all)') AS month, count(*) - count(place) AS previous_count,
    count(place) AS row_count, min(place) AS first_position, max(place) AS last_position
FROM (FROM old_rows UNION ALL BY NAME FROM new_rows)
GROUP BY ALL
