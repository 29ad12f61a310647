SELECT *, entry_timestamp AS start_at,
    lead(entry_timestamp) OVER (PARTITION BY postcode, trading_name ORDER BY entry_timestamp) AS end_at
FROM (
    SELECT DISTINCT ON (postcode, trading_name, entry_timestamp) *
    FROM unkeyed_station_changes
    WHERE entry_timestamp IS NOT NULL
    ORDER BY COLUMNS(*) DESC NULLS LAST
)
