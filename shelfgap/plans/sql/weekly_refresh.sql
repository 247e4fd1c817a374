-- uses: commodity_prices, cpi_indices, fx_rates, category_pressure
SELECT * FROM category_pressure
