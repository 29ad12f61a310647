SELECT forecourt_id, fuel_type_code, trading_name, brand_name, price, last_update,
    age // 86400000000 AS age_days
FROM (
    SELECT *, epoch_us((SELECT max(landed_at) FROM price_reports)) - epoch_us(last_update) AS age
    FROM current_prices
)
WHERE is_open AND age > 336 * 3600000000
