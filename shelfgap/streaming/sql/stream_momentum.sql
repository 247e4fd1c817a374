-- uses: momentum
SELECT * FROM momentum QUALIFY date = max(date) OVER (PARTITION BY commodity)
