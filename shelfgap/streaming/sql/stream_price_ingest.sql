-- uses: winning_bars
SELECT * FROM winning_bars
