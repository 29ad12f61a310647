SELECT forecourt_id, fuel_type_code, price_timestamp, price,
    count(DISTINCT entry_timestamp) AS notices, max(entry_timestamp) AS notice_at
FROM price_reports
JOIN station_updates USING (forecourt_id)
WHERE price IS NOT NULL AND (temporary_closure OR permanent_closure)
    AND price_timestamp > entry_timestamp AND price_timestamp <= entry_timestamp + INTERVAL 24 HOUR
GROUP BY ALL
