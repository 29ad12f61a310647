-- Every cell of the feed, with what it is when read as a flag, a time, a price and a coordinate.
WITH cells AS (
    SELECT *
    FROM (SELECT row_number() OVER () AS row_id, * FROM price_feed)
    UNPIVOT INCLUDE NULLS (sent FOR column_name IN (COLUMNS(* EXCLUDE (row_id, landed_at))))
),
shaped AS (
    SELECT *,
        CASE WHEN regexp_matches(sent,
                '^[A-Za-z]{3} [A-Za-z]{3} \d\d \d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d GMT\+\d\d[0-5]\d')
            AND sent[12:15] <> '0000' AND sent[30:33] <= '1800' THEN sent END AS stamp,
        CASE WHEN regexp_full_match(sent, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN trim(sent) END AS number
    FROM cells
)
SELECT row_id, landed_at, column_name, {
    'text': nullif(sent, ''),
    'flag': CASE lower(sent) WHEN 'true' THEN true WHEN 'false' THEN false END,
    'instant': try_strptime(stamp[5:24], '%b %d %Y %H:%M:%S')
        - to_minutes(stamp[30:31]::INT * 60 + stamp[32:33]::INT),
    'price': try_cast(try_cast(number AS DECIMAL(38, 24)) AS DECIMAL(10, 4)),
    'coordinate': try_cast(try_cast(number AS DECIMAL(38, 24)) AS DECIMAL(15, 10))
} AS reading
FROM shaped
