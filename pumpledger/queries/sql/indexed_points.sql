-- Each point's price over the mean of all points of its fuel and date.
SELECT *, price / avg(price) OVER (PARTITION BY fuel_type_code, price_timestamp::DATE) AS price_index
FROM price_points
