SELECT entry_timestamp, reported_name, trading_name, brand_name, temporary_closure, permanent_closure,
    if(motorway_service_station_flag, 'Motorway', if(supermarket_flag, 'Supermarket', 'Other'))
        AS forecourt_type,
    postcode, reported_latitude, reported_longitude
FROM silver_forecourts
WHERE end_at IS NULL AND NOT (temporary_closure OR permanent_closure)
