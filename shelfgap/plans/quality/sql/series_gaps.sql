WITH periods AS (
    SELECT 'commodity' AS kind, commodity AS label, date_trunc('week', obs_date) AS period, INTERVAL 7 DAY AS step
    FROM commodity_prices
    UNION
    SELECT 'category', category, date_trunc('month', obs_date), INTERVAL 1 MONTH FROM cpi_indices
), spans AS (
    SELECT *, lead(period) OVER (PARTITION BY kind, label ORDER BY period) AS next_period FROM periods
)
SELECT kind, label, (period + step)::DATE AS gap_start, (next_period - step)::DATE AS gap_end,
    len(range(period + step, next_period, step)) AS missing_periods
FROM spans
WHERE period + step < next_period
