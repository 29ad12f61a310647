SELECT * FROM silver_price_history
