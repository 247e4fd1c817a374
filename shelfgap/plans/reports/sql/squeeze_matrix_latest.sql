-- uses: latest_pressure
SELECT inflation_category,
    coalesce(max(cost_squeeze_score) FILTER (commodity = 'Cocoa'), 0) AS cocoa,
    coalesce(max(cost_squeeze_score) FILTER (commodity = 'Coffee'), 0) AS coffee,
    coalesce(max(cost_squeeze_score) FILTER (commodity = 'Sugar'), 0) AS sugar,
    coalesce(max(cost_squeeze_score) FILTER (commodity = 'Wheat'), 0) AS wheat,
    coalesce(avg(cost_squeeze_score) FILTER (commodity NOT IN ('Cocoa', 'Coffee', 'Sugar', 'Wheat')), 0)
        AS other_mean
FROM latest_pressure
GROUP BY inflation_category
