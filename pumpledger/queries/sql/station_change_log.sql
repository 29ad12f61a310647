SELECT forecourt_id, entry_timestamp AS changed_at, attribute,
    lag(new_value) OVER timeline AS old_value, new_value
FROM (
    SELECT forecourt_id, entry_timestamp,
        COLUMNS('_name$|_flag$|_closure$|^(phone_number|postcode|latitude|longitude)$')::VARCHAR
    FROM station_versions
)
UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (COLUMNS(* EXCLUDE (forecourt_id, entry_timestamp))))
WINDOW timeline AS (PARTITION BY forecourt_id, attribute ORDER BY entry_timestamp)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
