WITH histories AS (
    SELECT stage, forecourt_id, fuel_type_code, price_timestamp AS start_at, max(price) AS price,
        lead(price_timestamp) OVER (
            PARTITION BY stage, forecourt_id, fuel_type_code ORDER BY price_timestamp) AS end_at
    FROM (
        SELECT 'new' AS stage, * FROM price_reports
        UNION ALL SELECT 'old', * FROM price_reports WHERE landed_at < '2025-02-22'
    )
    WHERE price_timestamp IS NOT NULL
    GROUP BY stage, forecourt_id, fuel_type_code, price_timestamp
)
SELECT forecourt_id, fuel_type_code, start_at,
    CASE WHEN o.stage IS NULL THEN 'insert' WHEN n.price IS DISTINCT FROM o.price THEN 'reprice'
        WHEN n.end_at IS DISTINCT FROM o.end_at THEN 'close' END AS merge_action,
    n.price, n.end_at, o.price AS old_price, o.end_at AS old_end_at
FROM (SELECT * FROM histories WHERE stage = 'new') n
LEFT JOIN (SELECT * FROM histories WHERE stage = 'old') o USING (forecourt_id, fuel_type_code, start_at)
WHERE merge_action IS NOT NULL
