SELECT motorway_service_station_flag, supermarket_flag, temporary_closure, permanent_closure
FROM typed_feed
