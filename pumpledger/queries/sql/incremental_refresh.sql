SELECT postcode, reported_name, station_versions, last_entry,
    (SELECT count(*) FROM silver_forecourts t
        WHERE [t.postcode, t.reported_name] IS NOT DISTINCT FROM station) AS clean_versions,
    (SELECT count(*) FROM silver_price_history t
        WHERE [t.postcode, t.reported_name] IS NOT DISTINCT FROM station) AS price_versions,
    (SELECT count(price) FROM gold_latest_prices t
        WHERE [t.postcode, t.reported_name] IS NOT DISTINCT FROM station) AS priced_fuels,
    (SELECT max(last_update) FROM gold_latest_prices t
        WHERE [t.postcode, t.reported_name] IS NOT DISTINCT FROM station) AS last_update,
    (SELECT forecourt_type FROM gold_active_forecourts t
        WHERE [t.postcode, t.reported_name] IS NOT DISTINCT FROM station) AS forecourt_type,
    outward_postcode
FROM (
    SELECT postcode, trading_name AS reported_name, [postcode, trading_name] AS station,
        count(*) AS station_versions, max(entry_timestamp) AS last_entry
    FROM silver_station_history
    GROUP BY ALL
)
LEFT JOIN gold_postcodes USING (postcode)
