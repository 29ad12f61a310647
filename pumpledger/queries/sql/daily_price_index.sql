SELECT price_date, fuel_type_code, count(*) AS stations,
    count(*) FILTER (price_timestamp::DATE = price_date) AS fresh,
    median(price::DOUBLE) AS median_price, avg(price) AS mean_price,
    min(price) AS min_price, max(price) AS max_price
FROM (
    SELECT DISTINCT ON (price_date, forecourt_id, fuel_type_code) *
    FROM (SELECT DISTINCT price_timestamp::DATE AS price_date FROM price_points)
    JOIN price_points ON price_timestamp::DATE BETWEEN price_date - 30 AND price_date
    ORDER BY price_timestamp DESC
)
GROUP BY ALL
