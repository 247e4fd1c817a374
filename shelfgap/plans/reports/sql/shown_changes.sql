-- uses: fact_commodities
-- Yearly changes to one decimal, half to even on their shortest decimal form.
SELECT commodity, date, if(regexp_matches(yoy_change_pct::VARCHAR, '\.\d5$'),
    round_even(round(yoy_change_pct * 100) / 10, 0) / 10, printf('%.1f', yoy_change_pct)::DOUBLE) AS yoy_pct,
    CASE WHEN yoy_pct > 30 THEN 'Critical' WHEN yoy_pct > 10 THEN 'High' WHEN yoy_pct > 0 THEN 'Moderate'
        ELSE 'Low' END AS risk_level
FROM fact_commodities
WHERE yoy_change_pct IS NOT NULL
