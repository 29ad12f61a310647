-- Both metric views by area, station type and fuel, with the history behind their prices.
SELECT metric_view, geographic_postcode, forecourt_type, fuel_type_description, count(*) AS count,
    median(if(metric_view = 'cleaned', price, original_price::DOUBLE)) AS median_price,
    count(if(metric_view = 'cleaned', latitude + longitude, reported_latitude + reported_longitude))
        AS located,
    sum((
        SELECT count(*) FROM silver_price_history h
        WHERE h.postcode IS NOT DISTINCT FROM p.price_postcode
            AND h.reported_name IS NOT DISTINCT FROM p.reported_name AND h.fuel_type_code = p.fuel_type_code
    ))::BIGINT AS price_versions
FROM price_star p, (SELECT unnest(['cleaned', 'original']) AS metric_view)
GROUP BY ALL
