SELECT * FROM (
    SELECT entry_timestamp, trading_name AS reported_name,
        coalesce(trading_name, brand_name) AS trading_name, brand_name,
        motorway_service_station_flag, supermarket_flag, phone_number,
        temporary_closure IS TRUE AS temporary_closure, permanent_closure IS TRUE AS permanent_closure,
        postcode, address_line_1, address_line_2, city, county, country,
        latitude AS reported_latitude, longitude AS reported_longitude, start_at, end_at
    FROM silver_station_history
)
WHERE NOT regexp_matches(trading_name, '(?i)preprod|-new$')
    AND regexp_matches(brand_name, '(?i)pre-prod') IS NOT TRUE
