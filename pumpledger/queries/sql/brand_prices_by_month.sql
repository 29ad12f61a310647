SELECT month_start, brand_name, fuel_type_code, sum(points)::BIGINT AS points, count(*) AS stations,
    avg(own_mean) AS mean_price
FROM (
    SELECT date_trunc('month', price_timestamp)::DATE AS month_start, brand_name, fuel_type_code,
        p.forecourt_id, count(*) AS points, avg(price) AS own_mean
    FROM price_points p
    ASOF LEFT JOIN station_versions v
        ON p.forecourt_id = v.forecourt_id AND price_timestamp >= entry_timestamp
    GROUP BY ALL
)
GROUP BY ALL
