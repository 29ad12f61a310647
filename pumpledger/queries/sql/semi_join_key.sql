SELECT * FROM station_updates WHERE postcode IN (SELECT postcode FROM gold_postcodes)
