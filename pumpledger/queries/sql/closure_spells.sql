WITH marked AS (
    SELECT *, is_open
        IS DISTINCT FROM lag(is_open) OVER timeline AS opens
    FROM station_versions
    WINDOW timeline AS (PARTITION BY forecourt_id ORDER BY entry_timestamp)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY forecourt_id ORDER BY entry_timestamp) AS run FROM marked
),
periods AS (
    SELECT forecourt_id, is_open, min(entry_timestamp) AS closed_at,
        lead(min(entry_timestamp)) OVER (PARTITION BY forecourt_id ORDER BY run) AS reopened_at,
        bool_or(permanent_closure) IS TRUE AS permanent
    FROM numbered
    GROUP BY forecourt_id, run, is_open
)
SELECT forecourt_id, closed_at, reopened_at, epoch(reopened_at - closed_at) / 3600 AS hours, permanent,
    (SELECT count(DISTINCT (fuel_type_code, price_timestamp))
        FROM price_reports r
        WHERE r.forecourt_id = periods.forecourt_id AND price IS NOT NULL
            AND price_timestamp >= closed_at AND price_timestamp < coalesce(reopened_at, 'infinity')
    ) AS prices_meanwhile
FROM periods
WHERE NOT is_open
