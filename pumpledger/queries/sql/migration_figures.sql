-- The figures under the legacy rules. DuckDB cannot hash the keys, so they are given as a table
-- of each postcode as sent and name, with the spaced postcode and the key.
WITH versions AS (
    SELECT DISTINCT ON (forecourt_id, entry_timestamp) *
    FROM (
        SELECT b.* EXCLUDE (last_update_string) REPLACE (k.key AS forecourt_id, k.spaced AS postcode)
        FROM bronze_prices b
        JOIN legacy_keys k
            ON k.sent IS NOT DISTINCT FROM b.postcode AND k.name IS NOT DISTINCT FROM b.trading_name
        WHERE entry_timestamp IS NOT NULL
    )
    ORDER BY COLUMNS(*) DESC NULLS LAST
),
active AS (
    SELECT forecourt_id,
        if(motorway_service_station_flag, 'Motorway', if(supermarket_flag, 'Supermarket', 'Other'))
            AS forecourt_type
    FROM (SELECT DISTINCT ON (forecourt_id) * FROM versions ORDER BY entry_timestamp DESC)
    WHERE temporary_closure IS NOT TRUE AND permanent_closure IS NOT TRUE
        AND NOT regexp_matches(coalesce(trading_name, brand_name), '(?i)preprod|-new$')
        AND regexp_matches(brand_name, '(?i)pre-prod') IS NOT TRUE
),
facts AS (
    SELECT DISTINCT ON (forecourt_id, fuel_type_code) *,
        original_price > 1000 OR original_price >= 2.5 AND original_price < 5 AS is_beyond
    FROM (
        SELECT forecourt_id, postcode,
            unnest(['E5', 'E10', 'B7P', 'B7S', 'B10', 'HVO']) AS fuel_type_code,
            unnest([e5, e10, b7p, b7s, b10, hvo]) AS original_price,
            unnest([e5_timestamp, e10_timestamp, b7p_timestamp, b7s_timestamp, b10_timestamp,
                hvo_timestamp]) AS price_timestamp
        FROM versions
    )
    WHERE price_timestamp IS NOT NULL
    ORDER BY price_timestamp DESC, original_price DESC NULLS LAST, postcode DESC NULLS LAST
)
SELECT if(grouping(forecourt_id) = 0, 'station', 'area') AS grain,
    forecourt_id, forecourt_type, geographic_postcode, fuel_type_description,
    count(*) AS count, count(*) FILTER (is_beyond) AS unrepairable,
    median(if(is_beyond, NULL, pence::DOUBLE)) AS median_price,
    median(original_price::DOUBLE) AS median_original
FROM facts
LEFT JOIN repair_of ON sent = original_price
LEFT JOIN postcode_all_positions USING (postcode)
LEFT JOIN gold_fuel_types USING (fuel_type_code)
LEFT JOIN active USING (forecourt_id)
GROUP BY GROUPING SETS ((forecourt_id, forecourt_type), (geographic_postcode, fuel_type_description))
