SELECT forecourt_id, fuel_type_code, price_timestamp, price, neighbours::INT AS neighbours,
    middle::DOUBLE AS neighbour_median, (price - middle)::DOUBLE AS deviation
FROM (
    SELECT *, count(*) OVER nearby AS neighbours, median(price::DECIMAL(12, 6)) OVER nearby AS middle
    FROM price_points
    WINDOW nearby AS (PARTITION BY forecourt_id, fuel_type_code ORDER BY price_timestamp
        ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW)
)
WHERE neighbours >= 3 AND abs(price - middle) > 15
