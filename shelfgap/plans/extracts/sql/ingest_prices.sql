-- uses: winning_bars
SELECT date, price_usd, commodity FROM winning_bars
