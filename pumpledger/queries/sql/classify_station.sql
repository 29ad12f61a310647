SELECT forecourt_id, entry_timestamp,
    if(motorway_service_station_flag, 'Motorway', if(supermarket_flag, 'Supermarket', 'Other'))
        AS forecourt_type
FROM station_updates
