-- uses: momentum
WITH latest AS (
    SELECT commodity, arg_max(change_4w_pct, date) AS w4, arg_max(change_12w_pct, date) AS w12
    FROM momentum GROUP BY commodity
), ends AS (
    SELECT first(latest ORDER BY w12 DESC NULLS LAST, commodity) AS high,
        first(latest ORDER BY w12 NULLS LAST, commodity) AS low
    FROM latest HAVING count(*) > 0
)
SELECT high.commodity AS leader, high.w4 AS leader_change_4w_pct, high.w12 AS leader_change_12w_pct,
    low.commodity AS laggard, low.w4 AS laggard_change_4w_pct, low.w12 AS laggard_change_12w_pct
FROM ends
