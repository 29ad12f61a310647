SELECT * FROM prices_by_area
