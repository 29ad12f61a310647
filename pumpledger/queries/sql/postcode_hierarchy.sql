SELECT *,
    nullif(regexp_extract(upper(postcode), '^[A-Z]{1,2}'), '') AS geographic_postcode,
    nullif(regexp_extract(upper(postcode), '^[A-Z]{1,2}[0-9][0-9A-Z]?'), '') AS outward_postcode
FROM bronze_postcodes
