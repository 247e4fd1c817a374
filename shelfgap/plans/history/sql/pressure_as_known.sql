-- uses: category_pressure, past_price_facts
WITH monthly AS (
    SELECT run_date, category AS inflation_category, obs_date AS date,
        CASE WHEN isfinite(cpi_index) THEN cpi_index END AS level
    FROM cpi_indices
    JOIN unnest(['2025-01-01', '2025-04-01', '2025-07-01', '2025-10-01']::DATE[]) AS runs (run_date)
        ON fetched_at < run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, category, obs_date ORDER BY fetched_at DESC, row_id DESC) = 1
), shelf AS (
    SELECT *, (level - lag(level, 12) OVER w) / nullif(lag(level, 12) OVER w, 0) * 100 AS inflation
    FROM monthly
    WINDOW w AS (PARTITION BY run_date, inflation_category ORDER BY date)
), costs AS (
    SELECT run_date, commodity, date_trunc('month', p.date)::DATE AS date, arg_max_null(yoy, p.date) AS cost
    FROM past_price_facts p
    GROUP BY 1, 2, 3
    HAVING arg_max_null(price, p.date) IS NOT NULL
), fed AS (
    SELECT shelf.*, unnest(commodities) AS commodity
    FROM shelf
    JOIN (SELECT inflation_category, list(DISTINCT commodity) AS commodities FROM category_bridge GROUP BY 1)
        USING (inflation_category)
), known AS (
    SELECT run_date, inflation_category, commodity, max(fed.date) AS date,
        arg_max(coalesce(cost, 0) - coalesce(inflation, 0), fed.date) AS known_score
    FROM fed JOIN costs USING (run_date, commodity, date)
    GROUP BY 1, 2, 3
)
SELECT known.*, cost_squeeze_score AS final_score
FROM known LEFT JOIN category_pressure USING (inflation_category, commodity, date)
