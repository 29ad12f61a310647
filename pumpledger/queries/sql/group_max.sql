SELECT forecourt_id, fuel_type_code, max(price_timestamp) AS last_update
FROM price_reports
GROUP BY ALL
