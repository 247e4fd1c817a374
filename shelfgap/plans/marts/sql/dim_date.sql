SELECT obs_date AS date, year(obs_date) AS year, month(obs_date) AS month, quarter(obs_date) AS quarter,
    monthname(obs_date) AS month_name
FROM (SELECT obs_date FROM commodity_prices UNION SELECT obs_date FROM cpi_indices)
