-- uses: source_coverage, pressure_extremes, commodity_regime, fx_context, momentum_leaders
WITH quotes AS (
    SELECT commodity, arg_max_null(price_usd, date) AS price FROM fact_commodities GROUP BY commodity
), records (path, record) AS (
    SELECT 'metadata', json_object('last_updated', '2025-12-31T06:00:00Z')
    UNION ALL SELECT 'metadata.sources', (SELECT to_json(r) FROM source_coverage r)
    UNION ALL SELECT 'kpis', json_object(
        'fx_eur_usd', coalesce((SELECT latest FROM fx_context), 0),
        'cocoa_usd_t', coalesce((SELECT price FROM quotes WHERE commodity = 'Cocoa'), 0),
        'coffee_usd_lb', coalesce((SELECT price FROM quotes WHERE commodity = 'Coffee'), 0),
        'wheat_usd_bu', coalesce((SELECT price FROM quotes WHERE commodity = 'Wheat'), 0))
    UNION ALL SELECT 'summary.' || name, (SELECT to_json(r) FROM pressure_extremes r WHERE finding = name)
    FROM (VALUES ('top_pressure'), ('top_relief')) AS findings (name)
    UNION ALL SELECT 'summary.commodity_regime', (SELECT to_json(r) FROM commodity_regime r)
    UNION ALL SELECT 'summary.fx_context', (SELECT to_json(r) FROM fx_context r)
    UNION ALL SELECT 'summary.momentum', (SELECT to_json(r) FROM momentum_leaders r)
), members AS (
    SELECT path, record, unnest(coalesce(json_keys(record), [NULL])) AS name FROM records
)
SELECT concat_ws('.', path, name) AS path,
    CASE WHEN json_type(record, name) = 'VARCHAR' THEN record ->> name END AS text_value,
    CASE WHEN json_type(record, name) <> 'VARCHAR' THEN try_cast(record ->> name AS DOUBLE) END AS number_value
FROM members
WHERE name IS DISTINCT FROM 'finding'
