-- uses: overview_kpis, shock_heatmap, yoy_ranking, pass_through_points, risk_table, brand_risk, latest_pressure
WITH datasets (page, dataset, measures) AS (
    SELECT 'overview', 'overview_kpis', list(latest_value) FROM overview_kpis
    UNION ALL SELECT 'overview', 'fact_commodities', list(price_usd) FROM fact_commodities
    UNION ALL SELECT 'overview', 'fact_fx', list(fx_eur_usd) FROM fact_fx
    UNION ALL SELECT 'overview', 'fact_inflation', list(yoy_inflation_pct) FROM fact_inflation
    UNION ALL SELECT 'cost_shock', 'shock_heatmap', list(yoy_sum) FROM shock_heatmap
    UNION ALL SELECT 'cost_shock', 'yoy_ranking', list(yoy_pct) FROM yoy_ranking WHERE kind = 'commodity'
    UNION ALL SELECT 'cost_shock', 'pass_through_points', list(commodity_yoy_pct) FROM pass_through_points
    UNION ALL SELECT 'inflation', 'category_drilldown', list(cost_squeeze_score) FROM category_pressure
    UNION ALL SELECT 'risk', 'risk_table', list(commodity_yoy_pct) FROM risk_table
    UNION ALL SELECT 'risk', 'brand_risk', list(mean_yoy_pct) FROM brand_risk
    UNION ALL SELECT 'risk', 'latest_pressure', list(cost_squeeze_score) FROM latest_pressure
)
SELECT page, dataset, coalesce(len(measures), 0) AS row_count, coalesce(list_count(measures), 0) AS value_count,
    list_min(measures) AS min_value, list_max(measures) AS max_value,
    list_avg([abs(measure) FOR measure IN measures]) AS mean_abs_value,
    (SELECT r.sample_brands FROM risk_table r WHERE risk_rank = 1 AND dataset = 'risk_table') AS sample_brands
FROM datasets
