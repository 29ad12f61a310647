WITH diesel AS (SELECT * FROM price_points WHERE fuel_type_code = 'B7S'),
petrol AS (SELECT * FROM price_points WHERE fuel_type_code = 'E10'),
changes AS (
    SELECT i.forecourt_id, i.start_at, (d.price - p.price)::DECIMAL(10, 4) AS spread
    FROM (SELECT DISTINCT forecourt_id, price_timestamp AS start_at FROM price_points) i
    ASOF JOIN diesel d ON i.forecourt_id = d.forecourt_id AND i.start_at >= d.price_timestamp
    ASOF JOIN petrol p ON i.forecourt_id = p.forecourt_id AND i.start_at >= p.price_timestamp
    QUALIFY spread IS DISTINCT FROM lag(spread) OVER (PARTITION BY i.forecourt_id ORDER BY i.start_at)
)
SELECT forecourt_id, start_at,
    lead(start_at) OVER (PARTITION BY forecourt_id ORDER BY start_at) AS end_at, spread
FROM changes
