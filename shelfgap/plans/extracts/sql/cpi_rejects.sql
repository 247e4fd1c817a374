-- uses: index_items
SELECT response_id, outcome, count(*) AS item_count FROM index_items GROUP BY ALL
