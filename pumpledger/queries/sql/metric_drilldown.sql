SELECT CASE grouping(geographic_postcode, outward_postcode)
        WHEN 3 THEN 'country' WHEN 1 THEN 'area' ELSE 'district' END AS drill_level,
    fuel_type_description, geographic_postcode, outward_postcode,
    count(*) AS count, median(price) AS median_price
FROM price_star
WHERE forecourt_type IS NOT NULL
GROUP BY fuel_type_description, ROLLUP (geographic_postcode, outward_postcode)
