-- uses: momentum
-- A value whose shortest decimal form ends in an exact half goes to the even neighbour.
WITH packed AS (
    SELECT commodity, list(date::VARCHAR ORDER BY date) AS dates, list(price_usd ORDER BY date) AS prices,
        list_transform(list(wow_change_pct ORDER BY date), lambda x: if(regexp_matches(x::VARCHAR, '\.\d\d5$'),
            round_even(round(x * 1000) / 10, 0) / 100, printf('%.2f', x)::DOUBLE)) AS wow_pct,
        list_transform([arg_max_null(change_4w_pct, date), arg_max_null(change_12w_pct, date)],
            lambda x: if(regexp_matches(x::VARCHAR, '\.\d5$'),
                round_even(round(x * 100) / 10, 0) / 10, printf('%.1f', x)::DOUBLE)) AS changes
    FROM momentum
    GROUP BY commodity
)
SELECT * EXCLUDE (changes), changes[1] AS change_4w, changes[2] AS change_12w FROM packed
