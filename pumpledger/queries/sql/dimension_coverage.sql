SELECT CASE WHEN p.forecourt_type IS NOT NULL THEN 'active'
        WHEN s.start_at IS NOT NULL THEN 'closed' ELSE 'test' END AS station_status,
    CASE WHEN p.price_postcode IS NULL THEN 'missing' WHEN c.postcode IS NULL THEN 'unknown'
        WHEN c.latitude + c.longitude IS NULL THEN 'unlocated' ELSE 'located' END AS postcode_status,
    count(*) AS prices, count(*) - count(p.price) AS null_prices,
    count(DISTINCT [p.price_postcode, p.reported_name]) AS stations
FROM price_star p
LEFT JOIN (SELECT * FROM silver_forecourts WHERE end_at IS NULL) s
    ON s.postcode IS NOT DISTINCT FROM p.price_postcode
    AND s.reported_name IS NOT DISTINCT FROM p.reported_name
LEFT JOIN gold_postcodes c ON c.postcode = p.price_postcode
GROUP BY ALL
