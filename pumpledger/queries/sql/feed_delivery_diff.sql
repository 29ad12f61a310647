WITH seen AS (
    SELECT landed_at, dense_rank() OVER (ORDER BY landed_at) AS delivery, station,
        list_sort(list(DISTINCT stamp)) AS stamps
    FROM feed_sightings
    GROUP BY landed_at, station
),
compared AS (
    SELECT *, delivery - lag(delivery) OVER own AS gap, lag(stamps) OVER own AS earlier_stamps
    FROM seen
    WINDOW own AS (PARTITION BY station ORDER BY delivery)
)
SELECT landed_at, count(*) AS stations, count(*) FILTER (gap IS NULL) AS added,
    count(*) FILTER (gap > 1) AS returned,
    lag(count(*), 1, 0) OVER (ORDER BY landed_at) - count(*) FILTER (gap = 1) AS dropped,
    count(*) FILTER (gap = 1 AND stamps IS DISTINCT FROM earlier_stamps) AS updated
FROM compared
GROUP BY landed_at
