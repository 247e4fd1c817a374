-- uses: month_end_prices
SELECT date, commodity, price_usd AS commodity_price_usd, yoy_change_pct AS commodity_yoy_pct FROM month_end_prices
