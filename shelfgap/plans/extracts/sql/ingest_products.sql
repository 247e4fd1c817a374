-- uses: french_entries
SELECT * EXCLUDE (popularity_key, fetched_at)
FROM french_entries
WHERE product_name IS NOT NULL AND brand IS NOT NULL
