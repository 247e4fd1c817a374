SELECT *, CASE WHEN regexp_matches(bar_time, '^\d{4}-\d\d-\d\d') THEN try_cast(left(bar_time, 10) AS DATE) END AS date
FROM price_bars
