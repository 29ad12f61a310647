-- The change records without their hash key, which DuckDB cannot compute.
SELECT b.* EXCLUDE (last_update_string, forecourt_id) REPLACE (c.cleaned AS postcode)
FROM bronze_prices b
LEFT JOIN clean_postcode_of c ON c.sent = b.postcode
