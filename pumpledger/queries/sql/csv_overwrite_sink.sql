SELECT * FROM gold_postcodes
