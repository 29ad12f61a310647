-- The station, provider id and update text of every feed row.
SELECT cleaned AS postcode, nullif(trading_name, '') AS reported_name,
    dense_rank() OVER (ORDER BY cleaned, nullif(trading_name, '')) AS station,
    nullif(node_id, '') AS node_id, forecourt_update_timestamp AS stamp, landed_at
FROM price_feed f
LEFT JOIN clean_postcode_of ON sent = f.postcode
