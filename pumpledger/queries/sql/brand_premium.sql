SELECT brand, fuel_type_code, count(*) AS stations, count(*) FILTER (premium < 0) AS cheaper,
    median(price::DOUBLE) AS median_price, median(premium::DOUBLE)::DECIMAL(12, 6) AS median_premium
FROM (
    SELECT *, price - (median(price::DOUBLE) OVER (PARTITION BY area, fuel_type_code))::DECIMAL(12, 6)
        AS premium
    FROM current_prices
    WHERE is_open AND area IS NOT NULL
)
GROUP BY ALL
