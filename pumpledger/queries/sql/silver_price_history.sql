SELECT *, price_timestamp AS start_at,
    lead(price_timestamp) OVER (
        PARTITION BY postcode, reported_name, fuel_type_code ORDER BY price_timestamp) AS end_at
FROM (
    SELECT DISTINCT ON (postcode, reported_name, fuel_type_code, price_timestamp)
        * EXCLUDE (entry_timestamp)
    FROM silver_long_prices
    WHERE price_timestamp IS NOT NULL
    ORDER BY original_price DESC NULLS LAST
)
