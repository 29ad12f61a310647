SELECT geographic_postcode, forecourt_type, fuel_type_description,
    count(*) AS count, median(price) AS median_price
FROM price_star
WHERE forecourt_type IN ('Supermarket', 'Other')
GROUP BY ALL
