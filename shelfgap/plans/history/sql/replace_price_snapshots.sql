-- uses: fact_commodities, ingest_prices
WITH ranges AS (
    SELECT commodity, min(date) AS low, max(date) AS high FROM ingest_prices GROUP BY commodity
), fates AS (
    SELECT commodity, date, price_usd, if(date BETWEEN low AND high, 'deleted', 'kept') AS fate
    FROM fact_commodities LEFT JOIN ranges USING (commodity)
    UNION ALL
    SELECT commodity, date, price_usd, 'added' FROM ingest_prices
)
SELECT commodity, bool_or(fate = 'added') AS refreshed, count(*) FILTER (fate = 'deleted') AS deleted_count,
    count(*) FILTER (fate = 'added') AS added_count, count(*) FILTER (fate <> 'deleted') AS row_count,
    min(date) FILTER (fate <> 'deleted') AS first_date, max(date) FILTER (fate <> 'deleted') AS last_date,
    arg_max_null(price_usd, date) FILTER (fate <> 'deleted') AS last_price_usd
FROM fates
GROUP BY commodity
