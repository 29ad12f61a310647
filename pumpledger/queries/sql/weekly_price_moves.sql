SELECT date_trunc('week', price_timestamp)::DATE AS week_start, fuel_type_code,
    count(*) FILTER (step > 0) AS rises, count(*) FILTER (step < 0) AS cuts,
    count(DISTINCT forecourt_id) AS stations,
    avg(step) FILTER (step > 0) AS mean_rise, avg(-step) FILTER (step < 0) AS mean_cut,
    median(epoch(wait) / 3600) AS median_wait_hours
FROM (
    SELECT *, price - previous_price AS step, price_timestamp - lag(price_timestamp) OVER (
        PARTITION BY forecourt_id, fuel_type_code ORDER BY price_timestamp) AS wait
    FROM price_points
    WHERE price IS DISTINCT FROM previous_price
)
WHERE step IS NOT NULL
GROUP BY ALL
