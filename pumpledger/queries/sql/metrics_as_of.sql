WITH moments AS (
    SELECT unnest(['2024-12-01', '2025-01-01', '2025-02-01', '2025-03-01'])::TIMESTAMP AS as_of
),
prices AS (
    SELECT DISTINCT ON (as_of, forecourt_id, fuel_type_code) *
    FROM moments JOIN price_reports ON price_timestamp <= as_of
    ORDER BY price_timestamp DESC, price DESC NULLS LAST
),
types AS (
    SELECT DISTINCT ON (as_of, forecourt_id) as_of, forecourt_id,
        if(is_open, forecourt_type, NULL) AS forecourt_type
    FROM moments JOIN station_versions ON entry_timestamp <= as_of
    ORDER BY entry_timestamp DESC
)
SELECT as_of, forecourt_type, fuel_type_code, count(*) AS count,
    median(price::DOUBLE) FILTER (price BETWEEN 50 AND 500) AS median_price
FROM prices
LEFT JOIN types USING (as_of, forecourt_id)
GROUP BY ALL
