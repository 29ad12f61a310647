WITH marked AS (
    SELECT *, (trading_name, brand_name, forecourt_type, is_open)
        IS DISTINCT FROM lag((trading_name, brand_name, forecourt_type, is_open)) OVER timeline AS opens
    FROM station_versions
    WINDOW timeline AS (PARTITION BY forecourt_id ORDER BY entry_timestamp)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY forecourt_id ORDER BY entry_timestamp) AS run FROM marked
)
SELECT forecourt_id, min(entry_timestamp) AS start_at,
    lead(min(entry_timestamp)) OVER (PARTITION BY forecourt_id ORDER BY run) AS end_at,
    trading_name, brand_name, forecourt_type, is_open, count(*) AS versions
FROM numbered
GROUP BY forecourt_id, run, trading_name, brand_name, forecourt_type, is_open
