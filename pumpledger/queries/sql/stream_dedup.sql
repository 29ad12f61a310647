SELECT DISTINCT * EXCLUDE (landed_at) FROM station_updates
