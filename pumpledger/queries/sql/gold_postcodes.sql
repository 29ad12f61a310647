SELECT postcode,
    nullif(regexp_extract(upper(postcode), '^[A-Z]{1,2}'), '') AS geographic_postcode,
    nullif(regexp_extract(upper(postcode), '^[A-Z]{1,2}[0-9][0-9A-Z]?'), '') AS outward_postcode,
    latitude, longitude
FROM (
    SELECT DISTINCT ON (cleaned) cleaned AS postcode, latitude, longitude
    FROM postcode_loads l
    JOIN clean_postcode_of ON sent = l.postcode
    WHERE cleaned IS NOT NULL
    ORDER BY landed_at DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST
)
