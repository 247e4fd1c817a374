WITH subjects AS (
    SELECT 'commodity' AS kind, commodity AS subject,
        count(DISTINCT obs_date) FILTER (isfinite(price_usd)) AS observed
    FROM commodity_tickers LEFT JOIN commodity_prices USING (commodity) GROUP BY commodity
    UNION ALL
    SELECT 'cpi', idbank, count(DISTINCT obs_date) FILTER (isfinite(cpi_index))
    FROM cpi_series LEFT JOIN cpi_indices USING (idbank) GROUP BY idbank
)
SELECT *, observed > 0 AS passed FROM subjects
