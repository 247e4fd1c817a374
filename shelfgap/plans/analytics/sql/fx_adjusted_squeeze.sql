-- uses: category_pressure
SELECT date, inflation_category, commodity, cost_squeeze_score,
    (commodity_yoy_pct - fx_yoy_pct) / (100 + fx_yoy_pct) * 100 AS commodity_yoy_eur_pct,
    commodity_yoy_eur_pct - commodity_yoy_pct AS fx_effect,
    commodity_yoy_eur_pct - coalesce(yoy_inflation_pct, 0) AS eur_squeeze_score
FROM category_pressure
WHERE commodity_yoy_pct IS NOT NULL AND fx_yoy_pct <> -100
