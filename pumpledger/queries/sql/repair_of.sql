-- Each number ever sent as a price, with its unit and its exact amount in pence.
SELECT sent, branch,
    (sent::DECIMAL(20, 4) * CASE branch
        WHEN 'pounds' THEN 100 WHEN 'tens' THEN 10 WHEN 'pence' THEN 1 WHEN 'tenths' THEN 0.1
        WHEN 'huge' THEN CASE WHEN sent < 10000 THEN 0.1 WHEN sent < 100000 THEN 0.01 ELSE 0.001 END
    END)::DECIMAL(10, 7) AS pence
FROM (
    SELECT DISTINCT reading.price AS sent,
        CASE WHEN reading.price < 0.5 THEN 'placeholder' WHEN reading.price < 2.5 THEN 'pounds'
            WHEN reading.price < 50 THEN 'tens' WHEN reading.price <= 500 THEN 'pence'
            WHEN reading.price <= 1000 THEN 'tenths' ELSE 'huge' END AS branch
    FROM feed_values
    WHERE column_name LIKE 'fuel_price%' AND reading.price IS NOT NULL
)
