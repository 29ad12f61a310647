SELECT 'price_feed' AS dataset, count(*) AS row_count, NULL::BIGINT AS open_rows FROM price_feed
UNION ALL SELECT 'postcode_loads', count(*), NULL FROM postcode_loads
UNION ALL SELECT 'fuel_types', count(*), NULL FROM fuel_types
UNION ALL SELECT 'bronze_prices', count(*), NULL FROM bronze_prices
UNION ALL SELECT 'bronze_postcodes', count(*), NULL FROM bronze_postcodes
UNION ALL SELECT 'silver_station_changes', count(*), NULL FROM unkeyed_station_changes
UNION ALL SELECT 'silver_station_history', count(*), count(*) - count(end_at) FROM silver_station_history
UNION ALL SELECT 'silver_forecourts', count(*), count(*) - count(end_at) FROM silver_forecourts
UNION ALL SELECT 'silver_long_prices', count(*), NULL FROM silver_long_prices
UNION ALL SELECT 'silver_price_history', count(*), count(*) - count(end_at) FROM silver_price_history
UNION ALL SELECT 'gold_postcodes', count(*), NULL FROM gold_postcodes
UNION ALL SELECT 'gold_fuel_types', count(*), NULL FROM gold_fuel_types
UNION ALL SELECT 'gold_active_forecourts', count(*), NULL FROM gold_active_forecourts
UNION ALL SELECT 'gold_latest_prices', count(*), NULL FROM gold_latest_prices
UNION ALL SELECT 'gold_latest_original_prices', count(*), NULL FROM gold_latest_original_prices
