-- uses: month_end_prices, fact_inflation, fact_fx
SELECT i.date, b.inflation_category, i.cpi_index, i.yoy_inflation_pct, b.commodity,
    p.price_usd AS commodity_price_usd, p.yoy_change_pct AS commodity_yoy_pct,
    x.fx_eur_usd, x.yoy_change_pct AS fx_yoy_pct,
    coalesce(p.yoy_change_pct, 0) - coalesce(i.yoy_inflation_pct, 0) AS cost_squeeze_score
FROM (SELECT DISTINCT inflation_category, commodity FROM category_bridge) b
JOIN fact_inflation i ON i.category = b.inflation_category
JOIN month_end_prices p ON p.commodity = b.commodity AND p.date = i.date AND p.price_usd IS NOT NULL
LEFT JOIN fact_fx x ON x.date = i.date
