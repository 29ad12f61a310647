SELECT start_at AS last_update, postcode, reported_name, fuel_type_code, price
FROM silver_price_history
WHERE end_at IS NULL
