-- uses: fact_commodities
WITH recent AS (
    SELECT * EXCLUDE (yoy_change_pct) FROM fact_commodities
    QUALIFY row_number() OVER (PARTITION BY commodity ORDER BY date DESC) <= 16
)
SELECT *,
    (price_usd - lag(price_usd, 4) OVER w) / nullif(lag(price_usd, 4) OVER w, 0) * 100 AS change_4w_pct,
    (price_usd - lag(price_usd, 12) OVER w) / nullif(lag(price_usd, 12) OVER w, 0) * 100 AS change_12w_pct
FROM recent
WINDOW w AS (PARTITION BY commodity ORDER BY date)
