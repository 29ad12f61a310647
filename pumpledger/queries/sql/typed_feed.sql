-- Every feed row, typed.
SELECT
    cell['forecourt_update_timestamp'].text AS last_update_string,
    cell['forecourt_update_timestamp'].instant AS entry_timestamp,
    cell['node_id'].text AS forecourt_id,
    cell['trading_name'].text AS trading_name,
    cell['brand_name'].text AS brand_name,
    cell['is_motorway_service_station'].flag AS motorway_service_station_flag,
    cell['is_supermarket_service_station'].flag AS supermarket_flag,
    cell['public_phone_number'].text AS phone_number,
    cell['temporary_closure'].flag AS temporary_closure,
    cell['permanent_closure'].flag AS permanent_closure,
    cell['postcode'].text AS postcode,
    cell['address_line_1'].text AS address_line_1,
    cell['address_line_2'].text AS address_line_2,
    cell['city'].text AS city,
    cell['county'].text AS county,
    cell['country'].text AS country,
    cell['latitude'].coordinate AS latitude,
    cell['longitude'].coordinate AS longitude,
    cell['fuel_price_e5'].price AS e5,
    cell['price_change_effective_timestamp_e5'].instant AS e5_timestamp,
    cell['fuel_price_e10'].price AS e10,
    cell['price_change_effective_timestamp_e10'].instant AS e10_timestamp,
    cell['fuel_price_b7p'].price AS b7p,
    cell['price_change_effective_timestamp_b7p'].instant AS b7p_timestamp,
    cell['fuel_price_b7s'].price AS b7s,
    cell['price_change_effective_timestamp_b7s'].instant AS b7s_timestamp,
    cell['fuel_price_b10'].price AS b10,
    cell['price_change_effective_timestamp_b10'].instant AS b10_timestamp,
    cell['fuel_price_hvo'].price AS hvo,
    cell['price_change_effective_timestamp_hvo'].instant AS hvo_timestamp
FROM (SELECT map_from_entries(list((column_name, reading))) AS cell FROM feed_values GROUP BY row_id)
