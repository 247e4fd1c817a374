-- uses: winning_indices
-- The raw indices as the weekly job extracts them. They hide the stored table of this name.
SELECT * RENAME (date AS obs_date), -preference AS row_id, 0 AS fetched_at FROM winning_indices
