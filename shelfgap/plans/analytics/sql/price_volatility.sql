-- uses: fact_commodities
WITH positive AS (
    SELECT *, year(date) AS year, CASE WHEN price_usd > 0 THEN price_usd END AS price FROM fact_commodities
), extremes AS (
    SELECT *, min(price) OVER w AS low, max(price) OVER w AS high
    FROM positive
    WINDOW w AS (PARTITION BY commodity, year ORDER BY date)
)
SELECT commodity, year, count(wow_change_pct) AS change_count,
    stddev_samp(wow_change_pct) * sqrt(52) AS volatility_pct,
    max((price - low) / low * 100) AS max_rise_pct, max((high - price) / high * 100) AS max_fall_pct
FROM extremes
GROUP BY commodity, year
