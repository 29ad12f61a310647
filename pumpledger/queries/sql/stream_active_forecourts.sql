SELECT * FROM (
    SELECT forecourt_id, entry_timestamp, coalesce(trading_name, brand_name) AS trading_name, brand_name,
        forecourt_type, postcode, latitude AS reported_latitude, longitude AS reported_longitude
    FROM station_states
    WHERE is_open
)
WHERE NOT regexp_matches(trading_name, '(?i)preprod|-new$')
    AND regexp_matches(brand_name, '(?i)pre-prod') IS NOT TRUE
