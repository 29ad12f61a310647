-- The winning record of each station and time, with what several reports derive from it.
SELECT *, (temporary_closure OR permanent_closure) IS NOT TRUE AS is_open,
    if(motorway_service_station_flag, 'Motorway', if(supermarket_flag, 'Supermarket', 'Other'))
        AS forecourt_type,
    nullif(regexp_extract(upper(postcode), '^[A-Z]{1,2}'), '') AS area,
    upper(trim(brand_name, ' ')) AS brand,
    (abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)) IS TRUE
        AS is_located
FROM (
    SELECT DISTINCT ON (forecourt_id, entry_timestamp) *
    FROM station_updates
    WHERE entry_timestamp IS NOT NULL
    ORDER BY COLUMNS(*) DESC NULLS LAST
)
