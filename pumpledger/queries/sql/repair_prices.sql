SELECT fuel_type_code, original_price, pence::DOUBLE AS price
FROM unpivot_prices
LEFT JOIN repair_of ON sent = original_price
