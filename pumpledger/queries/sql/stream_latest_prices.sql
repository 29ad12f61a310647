SELECT DISTINCT ON (forecourt_id, fuel_type_code)
    forecourt_id, fuel_type_code, price_timestamp AS last_update, postcode, price,
    landed_at AS first_landed
FROM price_reports
WHERE price_timestamp IS NOT NULL
ORDER BY price_timestamp DESC, price DESC NULLS LAST, postcode DESC NULLS LAST, landed_at
