WITH price_cuts AS (
    SELECT forecourt_id, fuel_type_code, price_timestamp AS cut_at, brand_name,
        split_part(postcode, ' ', 1) AS district
    FROM price_points
    JOIN station_states USING (forecourt_id)
    WHERE price < previous_price AND district <> ''
),
judged AS (
    SELECT own.*, bool_or(rival.cut_at <= own.cut_at) IS NOT TRUE AS leads,
        bool_or(rival.cut_at > own.cut_at) AS is_followed
    FROM price_cuts own
    LEFT JOIN price_cuts rival
        ON rival.district = own.district AND rival.fuel_type_code = own.fuel_type_code
        AND rival.forecourt_id <> own.forecourt_id
        AND rival.cut_at BETWEEN own.cut_at - INTERVAL 24 HOUR AND own.cut_at + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT brand_name, fuel_type_code, count(*) AS cuts, count(*) FILTER (leads) AS leading_cuts,
    count(*) FILTER (leads AND is_followed) AS followed_leads
FROM judged
GROUP BY ALL
