-- uses: fact_commodities, past_price_facts
SELECT f.*, old.yoy AS previous_yoy_pct, CASE
    WHEN old.date IS NULL THEN 'inserted'
    WHEN price_usd IS DISTINCT FROM old.price THEN 'repriced'
    WHEN wow_change_pct IS DISTINCT FROM old.wow OR yoy_change_pct IS DISTINCT FROM old.yoy THEN 'restated'
    END AS outcome
FROM fact_commodities f
LEFT JOIN (SELECT * FROM past_price_facts WHERE run_date = DATE '2025-11-01') old USING (commodity, date)
WHERE outcome IS NOT NULL
