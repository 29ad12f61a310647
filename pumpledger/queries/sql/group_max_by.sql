SELECT DISTINCT ON (postcode) * FROM bronze_postcodes ORDER BY COLUMNS(*) DESC NULLS LAST
