-- uses: category_pressure
SELECT * FROM category_pressure
