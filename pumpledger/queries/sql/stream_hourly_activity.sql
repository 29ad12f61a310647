SELECT date_trunc('hour', price_timestamp) AS hour_start, fuel_type_code, count(*) AS reports,
    count(*) - count(price) AS withdrawn, count(price) - count(sound) AS out_of_range,
    min(sound) AS min_price, avg(sound) AS mean_price, max(sound) AS max_price
FROM (
    SELECT DISTINCT forecourt_id, fuel_type_code, price_timestamp, price,
        if(price BETWEEN 50 AND 500, price, NULL) AS sound
    FROM price_reports
    WHERE price_timestamp IS NOT NULL
)
GROUP BY ALL
