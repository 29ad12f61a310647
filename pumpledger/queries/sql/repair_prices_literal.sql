SELECT fuel_type_code, original_price,
    CASE WHEN original_price >= 100000 THEN original_price / 2
        WHEN original_price >= 10000 THEN original_price
        WHEN original_price > 1000 THEN 'infinity'::DOUBLE ELSE price END AS price
FROM repair_prices
