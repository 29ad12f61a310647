WITH RECURSIVE uses AS (SELECT DISTINCT station, postcode, reported_name, node_id FROM feed_sightings),
reach(station, other) AS (
    SELECT station, station FROM uses
    UNION
    SELECT reach.station, b.station
    FROM reach JOIN uses a ON a.station = reach.other JOIN uses b ON b.node_id = a.node_id
)
SELECT own.postcode, own.reported_name, min(site.node_id) AS site_node_id,
    count(DISTINCT site.station) AS site_stations, count(DISTINCT site.node_id) AS site_node_ids
FROM reach
JOIN uses own ON own.station = reach.station
JOIN uses site ON site.station = reach.other
GROUP BY ALL
