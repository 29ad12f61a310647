-- Each station's newest version.
SELECT DISTINCT ON (forecourt_id) * FROM station_versions ORDER BY entry_timestamp DESC
