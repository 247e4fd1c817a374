-- uses: category_pressure
SELECT p.date, inflation_category, commodity, p.cost_squeeze_score - q.cost_squeeze_score AS score_change,
    (100 + q.commodity_yoy_pct) * (p.commodity_price_usd / q.commodity_price_usd - 1) AS price_effect,
    p.commodity_yoy_pct - q.commodity_yoy_pct - price_effect AS base_effect,
    q.yoy_inflation_pct - p.yoy_inflation_pct AS shelf_effect
FROM category_pressure p JOIN category_pressure q USING (inflation_category, commodity)
WHERE q.date = p.date - INTERVAL 1 MONTH AND q.commodity_price_usd <> 0 AND base_effect + shelf_effect IS NOT NULL
