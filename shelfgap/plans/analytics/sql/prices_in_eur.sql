-- uses: fact_commodities
WITH usable AS (SELECT * FROM fx_rates WHERE isfinite(fx_eur_usd) AND fx_eur_usd > 0)
SELECT commodity, date, price_usd, CASE WHEN date - obs_date <= 7 THEN obs_date END AS fx_date,
    CASE WHEN date - obs_date <= 7 THEN usable.fx_eur_usd END AS fx_eur_usd,
    CASE WHEN date - obs_date <= 7 THEN price_usd / usable.fx_eur_usd END AS price_eur
FROM fact_commodities ASOF LEFT JOIN usable ON date >= obs_date
