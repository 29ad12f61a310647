-- The newest price of each station and fuel, if believable, with the station's state.
SELECT s.*, fuel_type_code, price, last_update
FROM stream_latest_prices
JOIN station_states s USING (forecourt_id)
WHERE price BETWEEN 50 AND 500
