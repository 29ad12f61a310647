SELECT postcode, reported_name, node_id, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
    count(*) AS row_count, count(*) OVER (PARTITION BY postcode, reported_name) AS node_ids
FROM feed_sightings
WHERE node_id IS NOT NULL
GROUP BY postcode, reported_name, node_id
QUALIFY node_ids > 1
