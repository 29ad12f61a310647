SELECT forecourt_id, fuel_type_code, price_timestamp AS start_at,
    lead(price_timestamp) OVER (PARTITION BY forecourt_id, fuel_type_code ORDER BY price_timestamp)
        AS end_at,
    postcode, price
FROM (
    SELECT DISTINCT ON (forecourt_id, fuel_type_code, price_timestamp) *
    FROM price_reports
    WHERE price_timestamp IS NOT NULL
    ORDER BY price DESC NULLS LAST, postcode DESC NULLS LAST
)
