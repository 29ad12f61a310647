SELECT *, (price - previous_price)::DECIMAL(10, 4) AS jump FROM price_points WHERE abs(jump) >= 10
