SELECT geographic_postcode, fuel_type_description, count(*) AS count, median(price) AS median_price
FROM price_star
GROUP BY ALL
