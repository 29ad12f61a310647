WITH RECURSIVE stations AS (SELECT * FROM station_states WHERE is_open AND is_located),
links AS (
    SELECT a.forecourt_id AS here, b.forecourt_id AS there,
        2 * 6371 * asin(least(1, sqrt(sin(radians(a.latitude - b.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(a.longitude - b.longitude) / 2) ^ 2))) AS km
    FROM stations a
    JOIN stations b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
    WHERE km <= 2
),
reach(forecourt_id, other) AS (
    SELECT forecourt_id, forecourt_id FROM stations
    UNION
    SELECT forecourt_id, there FROM reach JOIN links ON here = other
),
members AS (
    SELECT *, count(brand) OVER (PARTITION BY market_id, brand) AS brand_stations
    FROM (SELECT forecourt_id, min(other) AS market_id FROM reach GROUP BY ALL)
    JOIN stations USING (forecourt_id)
)
SELECT forecourt_id, market_id, count(*) OVER market AS market_size,
    count(DISTINCT brand) OVER market AS brands, max(brand_stations) OVER market AS top_brand_stations
FROM members
WINDOW market AS (PARTITION BY market_id)
