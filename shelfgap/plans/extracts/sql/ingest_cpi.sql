-- uses: winning_indices
SELECT date, cpi_index, category, idbank FROM winning_indices
