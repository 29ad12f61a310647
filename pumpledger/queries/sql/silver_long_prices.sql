SELECT postcode, reported_name, entry_timestamp, fuel_type_code, original_price,
    pence::DOUBLE AS price, price_timestamp
FROM (
    SELECT postcode, trading_name AS reported_name, entry_timestamp,
        unnest(['E5', 'E10', 'B7P', 'B7S', 'B10', 'HVO']) AS fuel_type_code,
        unnest([e5, e10, b7p, b7s, b10, hvo]) AS original_price,
        unnest([e5_timestamp, e10_timestamp, b7p_timestamp, b7s_timestamp, b10_timestamp,
            hvo_timestamp]) AS price_timestamp
    FROM silver_station_history
)
LEFT JOIN repair_of ON sent = original_price
