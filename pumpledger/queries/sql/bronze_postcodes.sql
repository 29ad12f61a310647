SELECT landed_at AS ingestion_time, nullif(postcode, '') AS postcode, latitude, longitude
FROM postcode_loads
