-- uses: category_pressure
-- arg_max skips null values.
SELECT max(p.date) AS date, inflation_category, arg_max(COLUMNS('cpi_index|yoy_inflation_pct'), p.date),
    commodity, arg_max(COLUMNS('^commodity_|^fx_|score$'), p.date)
FROM category_pressure p
GROUP BY inflation_category, commodity
