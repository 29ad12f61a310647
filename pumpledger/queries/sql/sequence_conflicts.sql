SELECT forecourt_id, fuel_type_code, price_timestamp, count(*) AS row_count,
    count(DISTINCT [price]) AS price_count, max(price) AS kept_price,
    first(price ORDER BY landed_at DESC, price DESC NULLS LAST) AS last_sent_price,
    kept_price IS DISTINCT FROM last_sent_price AS overruled
FROM price_reports
WHERE price_timestamp IS NOT NULL
GROUP BY forecourt_id, fuel_type_code, price_timestamp
HAVING price_count > 1
