WITH periods AS (
    SELECT *, least(
        lead(price_timestamp) OVER (PARTITION BY forecourt_id, fuel_type_code ORDER BY price_timestamp),
        (SELECT max(landed_at) FROM price_reports)) AS held_until
    FROM price_points
),
pieces AS (
    SELECT *, epoch(least(held_until, month + INTERVAL 1 MONTH) - greatest(price_timestamp, month)) AS held
    FROM (
        SELECT *, unnest(generate_series(
            date_trunc('month', price_timestamp)::TIMESTAMP, held_until, INTERVAL 1 MONTH)) AS month
        FROM periods
    )
)
SELECT forecourt_id, fuel_type_code, month::DATE AS month_start, sum(held) / 3600 AS hours,
    sum(held * price) / sum(held) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM pieces
WHERE held > 0
GROUP BY ALL
