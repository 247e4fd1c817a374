-- uses: french_entries
SELECT row_number() OVER (
        ORDER BY popularity_key DESC NULLS LAST, product_id NULLS LAST, response_id, entry_index
    ) AS popularity_rank,
    popularity_key, product_id, product_name, brand, category, nutriscore, origin_country
FROM french_entries
QUALIFY popularity_rank <= 500 AND product_name IS NOT NULL AND brand IS NOT NULL
