SELECT geographic_postcode, fuel_type_description, count(*) AS count,
    median(price::DOUBLE) FILTER (price BETWEEN 50 AND 500) AS median_price
FROM stream_latest_prices
LEFT JOIN gold_postcodes USING (postcode)
LEFT JOIN gold_fuel_types USING (fuel_type_code)
GROUP BY ALL
