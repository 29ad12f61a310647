SELECT geographic_postcode, fuel_type_code, fuel_type_description,
    (rank() OVER (market ORDER BY price))::INT AS price_rank,
    postcode, reported_name, trading_name, brand_name, price, last_update,
    count(*) OVER market AS competitors
FROM price_star
WHERE price IS NOT NULL AND forecourt_type IS NOT NULL AND geographic_postcode IS NOT NULL
WINDOW market AS (PARTITION BY geographic_postcode, fuel_type_code)
QUALIFY price_rank <= 5
