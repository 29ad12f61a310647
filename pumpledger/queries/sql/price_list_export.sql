SELECT s.postcode, s.reported_name, trading_name, brand_name, forecourt_type,
    reported_latitude, reported_longitude,
    (max(price) FILTER (fuel_type_code = 'E5'))::DECIMAL(10, 7) AS e5,
    (max(price) FILTER (fuel_type_code = 'E10'))::DECIMAL(10, 7) AS e10,
    (max(price) FILTER (fuel_type_code = 'B7P'))::DECIMAL(10, 7) AS b7p,
    (max(price) FILTER (fuel_type_code = 'B7S'))::DECIMAL(10, 7) AS b7s,
    (max(price) FILTER (fuel_type_code = 'B10'))::DECIMAL(10, 7) AS b10,
    (max(price) FILTER (fuel_type_code = 'HVO'))::DECIMAL(10, 7) AS hvo,
    max(last_update) AS last_update
FROM gold_active_forecourts s
LEFT JOIN gold_latest_prices p
    ON p.postcode IS NOT DISTINCT FROM s.postcode AND p.reported_name IS NOT DISTINCT FROM s.reported_name
GROUP BY ALL
