-- uses: category_pressure
SELECT p.date, inflation_category, commodity, p.commodity_yoy_pct,
    (later.cpi_index - earlier.cpi_index) / nullif(earlier.cpi_index, 0) * 100 AS cpi_change_pct,
    1 - cpi_change_pct / p.commodity_yoy_pct AS absorbed_share
FROM category_pressure p
JOIN category_pressure calm USING (inflation_category, commodity)
LEFT JOIN fact_inflation earlier ON earlier.category = inflation_category AND earlier.date = p.date - INTERVAL 1 YEAR
LEFT JOIN fact_inflation later ON later.category = inflation_category AND later.date = p.date + INTERVAL 6 MONTH
WHERE calm.date = p.date - INTERVAL 1 MONTH AND p.commodity_yoy_pct > 30 AND calm.commodity_yoy_pct <= 30
