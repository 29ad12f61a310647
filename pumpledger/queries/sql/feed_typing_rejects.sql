SELECT landed_at, column_name,
    count(*) FILTER (text IS NULL) AS missing,
    count(text) FILTER (NOT readable) AS rejected,
    count(*) FILTER (readable) AS accepted,
    min(text) FILTER (NOT readable) AS rejected_example
FROM (
    SELECT landed_at, column_name, reading.text AS text, CASE
        WHEN column_name LIKE '%timestamp%' THEN reading.instant IS NOT NULL
        WHEN column_name LIKE 'is%' OR column_name LIKE '%closure' THEN reading.flag IS NOT NULL
        WHEN column_name IN ('latitude', 'longitude') THEN reading.coordinate IS NOT NULL
        WHEN column_name LIKE 'fuel_price%' THEN reading.price IS NOT NULL END AS readable
    FROM feed_values
)
WHERE readable IS NOT NULL
GROUP BY ALL
