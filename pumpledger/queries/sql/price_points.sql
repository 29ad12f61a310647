-- The greatest believable price of each station, fuel and time, and the point before it.
SELECT forecourt_id, fuel_type_code, price_timestamp, max(price) AS price,
    lag(price_timestamp) OVER series AS previous_timestamp, lag(max(price)) OVER series AS previous_price
FROM price_reports
WHERE price_timestamp IS NOT NULL AND price BETWEEN 50 AND 500
GROUP BY forecourt_id, fuel_type_code, price_timestamp
WINDOW series AS (PARTITION BY forecourt_id, fuel_type_code ORDER BY price_timestamp)
