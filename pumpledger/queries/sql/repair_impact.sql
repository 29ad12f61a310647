SELECT brand_name, fuel_type_description, count(*) AS count,
    count(price) FILTER (original_price NOT BETWEEN 50 AND 500) AS rescaled,
    count(original_price) FILTER (price IS NULL) AS blanked,
    median(original_price::DOUBLE) AS median_original, median(price) AS median_cleaned,
    avg(original_price) AS mean_original, avg(price) AS mean_cleaned
FROM price_star
GROUP BY ALL
