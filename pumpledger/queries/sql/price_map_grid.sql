SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
    floor(longitude * cells_per_degree)::INT AS cell_x, fuel_type_code, count(*) AS stations,
    min(price) AS min_price, median(price::DOUBLE) AS median_price, max(price) AS max_price
FROM (SELECT *, unnest([1, 10, 50]) AS cells_per_degree FROM current_prices WHERE is_open AND is_located)
GROUP BY ALL
