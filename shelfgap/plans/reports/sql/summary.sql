-- uses: pressure_extremes, commodity_regime, fx_context, momentum_leaders
WITH extremes AS (
    SELECT finding, struct_pack(commodity, category, score, commodity_yoy_pct, inflation_yoy_pct) AS pair
    FROM pressure_extremes
)
SELECT (SELECT pair FROM extremes WHERE finding = 'top_pressure') AS top_pressure,
    (SELECT pair FROM extremes WHERE finding = 'top_relief') AS top_relief,
    (SELECT r FROM commodity_regime r) AS commodity_regime,
    (SELECT r FROM fx_context r) AS fx_context,
    (SELECT r FROM momentum_leaders r) AS momentum
