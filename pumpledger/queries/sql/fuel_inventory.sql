-- Per fuel, its impossible prices, and what a refresh publishes if there are none.
SELECT fuel AS fuel_type_code,
    (SELECT count(*) FROM silver_long_prices WHERE fuel_type_code = fuel AND price NOT BETWEEN 50 AND 500)
        AS violations,
    (SELECT count(*) FROM silver_price_history WHERE fuel_type_code = fuel) AS price_versions,
    count(last_update) AS latest_prices, sum(price) AS price_sum, max(last_update) AS last_update,
    (SELECT count(*) FROM gold_active_forecourts) AS active_stations
FROM (SELECT unnest(['E5', 'E10', 'B7P', 'B7S', 'B10', 'HVO']) AS fuel)
LEFT JOIN gold_latest_prices ON fuel_type_code = fuel
GROUP BY fuel
