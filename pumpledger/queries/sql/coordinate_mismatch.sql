SELECT forecourt_id, postcode, if(is_located AND is_known, km, NULL) AS distance_km,
    CASE WHEN NOT is_located THEN 'no_position' WHEN is_known IS NOT TRUE THEN 'no_reference'
        WHEN km <= 2 THEN 'ok' WHEN abs(longitude) <= 90 AND swapped_km <= 2 THEN 'swapped'
        ELSE 'far' END AS verdict
FROM (
    SELECT s.*, abs(north) <= 90 AND abs(east) <= 180 AND (north <> 0 OR east <> 0) AS is_known,
        2 * 6371 * asin(least(1, sqrt(sin(radians(latitude - north) / 2) ^ 2
            + abs(cos(radians(latitude)) * cos(radians(north))) * sin(radians(longitude - east) / 2) ^ 2)))
            AS km,
        2 * 6371 * asin(least(1, sqrt(sin(radians(longitude - north) / 2) ^ 2
            + abs(cos(radians(longitude)) * cos(radians(north))) * sin(radians(latitude - east) / 2) ^ 2)))
            AS swapped_km
    FROM station_states s
    LEFT JOIN (SELECT postcode, latitude AS north, longitude AS east FROM gold_postcodes) USING (postcode)
)
