SELECT CASE
        WHEN grouping(fuel_type_description) = 1 THEN 'total' WHEN grouping(brand_name) = 0 THEN 'brand'
        WHEN grouping(outward_postcode) = 0 THEN 'district' WHEN grouping(price) = 0 THEN 'price'
        WHEN grouping(trading_name) = 0 THEN 'map' ELSE 'fuel' END AS grain,
    trading_name, brand_name, forecourt_type, postcode, fuel_type_description, price,
    geographic_postcode, outward_postcode, latitude, longitude,
    count(*) AS count, median(measured) AS median_price
FROM (
    SELECT * REPLACE (price::DECIMAL(10, 7) AS price), price AS measured
    FROM price_star
)
GROUP BY GROUPING SETS (
    (),
    (fuel_type_description),
    (fuel_type_description, brand_name, forecourt_type),
    (fuel_type_description, geographic_postcode, outward_postcode),
    (fuel_type_description, price),
    (fuel_type_description, trading_name, postcode, latitude, longitude)
)
