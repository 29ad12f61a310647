SELECT forecourt_type, brand_name, count(*) AS count FROM price_star GROUP BY ALL
