-- uses: yoy_ranking
SELECT first(label ORDER BY yoy_pct DESC, label) AS leader, max(yoy_pct) AS leader_yoy_pct,
    first(label ORDER BY yoy_pct, label) AS laggard, min(yoy_pct) AS laggard_yoy_pct
FROM yoy_ranking
WHERE kind = 'commodity'
HAVING count(*) > 0
