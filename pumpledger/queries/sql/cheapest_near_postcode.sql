WITH centres AS (
    SELECT * FROM gold_postcodes
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
pairs AS (
    SELECT a.postcode, b.forecourt_id, b.price,
        2 * 6371 * asin(least(1, sqrt(sin(radians(a.latitude - b.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(a.longitude - b.longitude) / 2) ^ 2))) AS km
    FROM centres a
    JOIN current_prices b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
    WHERE is_open AND is_located AND fuel_type_code = 'E10' AND km <= 5
)
SELECT DISTINCT ON (postcode) postcode, count(km) OVER (PARTITION BY postcode) AS stations,
    forecourt_id, price, km AS distance_km
FROM centres
LEFT JOIN pairs USING (postcode)
ORDER BY price, forecourt_id
