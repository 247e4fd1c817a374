-- uses: exposed_products
WITH texts AS (
    SELECT category, count(*) AS row_count, exposure FROM exposed_products WHERE category IS NOT NULL GROUP BY ALL
)
SELECT texts.*, list_filter(split(nullif(keywords, ''), '|'), lambda word: word IN lower(category))[1] AS keyword,
    NOT regexp_matches(lower(category), '(^|\PL)' || keyword) AS inside_word, (
        SELECT coalesce(list(later.exposure ORDER BY later.priority), []) FROM exposure_rules later
        WHERE later.priority > deciding.priority AND later.exposure <> 'Other'
            AND regexp_matches(lower(category), later.keywords)
    ) AS overruled
FROM texts JOIN exposure_rules deciding USING (exposure)
