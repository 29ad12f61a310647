WITH offers AS (SELECT * FROM current_prices WHERE is_open AND is_located),
pairs AS (
    SELECT a.forecourt_id, a.fuel_type_code, b.price AS rival_price,
        2 * 6371 * asin(least(1, sqrt(sin(radians(a.latitude - b.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(a.longitude - b.longitude) / 2) ^ 2))) AS km
    FROM offers a
    JOIN offers b ON a.fuel_type_code = b.fuel_type_code AND a.forecourt_id <> b.forecourt_id
    WHERE km <= 5
)
SELECT forecourt_id, fuel_type_code, price, count(km) AS rivals,
    count(*) FILTER (rival_price < price) AS cheaper_rivals,
    min(rival_price) AS lowest_rival_price, min(km) AS nearest_km
FROM offers
LEFT JOIN pairs USING (forecourt_id, fuel_type_code)
GROUP BY ALL
