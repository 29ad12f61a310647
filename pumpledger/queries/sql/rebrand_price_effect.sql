WITH rebrands AS (
    SELECT forecourt_id, entry_timestamp AS rebranded_at,
        lag(brand_name) OVER timeline AS old_brand, brand_name AS new_brand
    FROM station_versions
    WINDOW timeline AS (PARTITION BY forecourt_id ORDER BY entry_timestamp)
    QUALIFY brand <> lag(brand) OVER timeline
)
SELECT forecourt_id, rebranded_at, fuel_type_code, old_brand, new_brand,
    count(*) FILTER (price_timestamp < rebranded_at) AS points_before,
    count(*) FILTER (price_timestamp >= rebranded_at) AS points_after,
    avg(price_index) FILTER (price_timestamp < rebranded_at) AS index_before,
    avg(price_index) FILTER (price_timestamp >= rebranded_at) AS index_after
FROM rebrands
JOIN indexed_points USING (forecourt_id)
WHERE price_timestamp >= rebranded_at - INTERVAL 14 DAY AND price_timestamp < rebranded_at + INTERVAL 14 DAY
GROUP BY ALL
HAVING points_before > 0 AND points_after > 0
