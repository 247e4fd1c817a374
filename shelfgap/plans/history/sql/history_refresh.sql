-- uses: category_pressure, upsert_prices, winning_indices
WITH stored AS (
    SELECT obs_date AS date, if(isfinite(cpi_index), cpi_index, NULL) AS cpi_index, category, idbank, fetched_at, row_id
    FROM cpi_indices
    QUALIFY row_number() OVER (PARTITION BY idbank, obs_date ORDER BY fetched_at DESC, row_id DESC) = 1
), indices AS (
    FROM (FROM stored ANTI JOIN winning_indices USING (idbank, date) UNION ALL BY NAME FROM winning_indices)
    QUALIFY row_number() OVER (
        PARTITION BY category, date ORDER BY preference NULLS LAST, fetched_at DESC, row_id DESC) = 1
), shelf AS (
    SELECT date, category AS inflation_category, cpi_index,
        (cpi_index - lag(cpi_index, 12) OVER w) / nullif(lag(cpi_index, 12) OVER w, 0) * 100 AS yoy_inflation_pct
    FROM indices
    WINDOW w AS (PARTITION BY category ORDER BY date)
), costs AS (
    SELECT date_trunc('month', p.date)::DATE AS date, commodity, price_usd AS commodity_price_usd,
        (price_usd - lag(price_usd, 52) OVER w) / nullif(lag(price_usd, 52) OVER w, 0) * 100 AS commodity_yoy_pct
    FROM upsert_prices p
    WINDOW w AS (PARTITION BY commodity ORDER BY p.date)
    QUALIFY p.date = max(p.date) OVER (PARTITION BY commodity, date_trunc('month', p.date))
), refreshed AS (
    SELECT *, coalesce(commodity_yoy_pct, 0) - coalesce(yoy_inflation_pct, 0) AS cost_squeeze_score
    FROM (SELECT DISTINCT * FROM category_bridge)
    JOIN shelf USING (inflation_category) JOIN costs USING (commodity, date)
    WHERE commodity_price_usd IS NOT NULL
)
SELECT date, inflation_category, commodity, n.cpi_index, n.yoy_inflation_pct, n.commodity_price_usd,
    n.commodity_yoy_pct, n.cost_squeeze_score, o.cost_squeeze_score AS previous_score,
    CASE WHEN o.date IS NULL THEN 'inserted' WHEN n.date IS NULL THEN 'deleted' ELSE 'restated' END AS outcome
FROM refreshed n FULL JOIN category_pressure o USING (date, inflation_category, commodity)
WHERE [n.cpi_index, n.yoy_inflation_pct, n.commodity_price_usd, n.commodity_yoy_pct]
    IS DISTINCT FROM [o.cpi_index, o.yoy_inflation_pct, o.commodity_price_usd, o.commodity_yoy_pct]
