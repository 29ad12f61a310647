SELECT *
FROM price_reports
QUALIFY price_timestamp = max(price_timestamp) OVER (PARTITION BY forecourt_id, fuel_type_code)
