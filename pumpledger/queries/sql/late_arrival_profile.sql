WITH versions AS (
    SELECT price_timestamp AS effective, min(landed_at) AS arrival,
        min(min(landed_at)) OVER (
            PARTITION BY forecourt_id, fuel_type_code ORDER BY price_timestamp DESC) < arrival AS late
    FROM price_reports
    WHERE price_timestamp IS NOT NULL
    GROUP BY forecourt_id, fuel_type_code, price_timestamp
)
SELECT landed_at, row_count, undated, count(arrival) AS new_versions,
    count(*) FILTER (late) AS late_versions, min(effective) FILTER (late) AS oldest_late
FROM (
    SELECT landed_at, count(*) AS row_count, count(*) - count(price_timestamp) AS undated
    FROM price_reports
    GROUP BY ALL
)
LEFT JOIN versions ON arrival = landed_at
GROUP BY ALL
