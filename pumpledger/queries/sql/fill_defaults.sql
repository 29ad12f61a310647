SELECT *
    REPLACE (coalesce(trading_name, brand_name) AS trading_name,
        temporary_closure IS TRUE AS temporary_closure, permanent_closure IS TRUE AS permanent_closure)
    RENAME (latitude AS reported_latitude, longitude AS reported_longitude),
    s.trading_name AS reported_name
FROM station_updates s
