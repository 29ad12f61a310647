SELECT * FROM bronze_prices
