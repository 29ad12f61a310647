SELECT fuel_type_description, median(price) AS median_price FROM price_star GROUP BY ALL
