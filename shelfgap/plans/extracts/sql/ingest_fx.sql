-- uses: scan_fx_csv
SELECT date, fx_eur_usd
FROM scan_fx_csv
WHERE date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' AND fx_eur_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, response_id DESC, fx_eur_usd) = 1
