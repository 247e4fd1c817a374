-- uses: winning_bars
-- The raw prices as the weekly job extracts them. They hide the stored table of this name.
SELECT * RENAME (date AS obs_date) FROM winning_bars
