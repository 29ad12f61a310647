SELECT p.postcode AS price_postcode, p.reported_name, p.fuel_type_code, p.start_at AS last_update,
    p.price, p.original_price, f.fuel_type_description,
    c.geographic_postcode, c.outward_postcode, c.latitude, c.longitude,
    s.trading_name, s.brand_name, s.forecourt_type, s.postcode, s.reported_latitude, s.reported_longitude
FROM silver_price_history p
LEFT JOIN gold_postcodes c ON c.postcode = p.postcode
LEFT JOIN gold_fuel_types f ON f.fuel_type_code = p.fuel_type_code
LEFT JOIN gold_active_forecourts s
    ON s.postcode IS NOT DISTINCT FROM p.postcode AND s.reported_name IS NOT DISTINCT FROM p.reported_name
WHERE p.end_at IS NULL
