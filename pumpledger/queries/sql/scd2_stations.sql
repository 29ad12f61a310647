SELECT * FROM silver_station_history
