SELECT landed_at,
    CASE WHEN name IS NULL THEN 'no_name' WHEN contains(name, 'preprod') THEN 'name_preprod'
        WHEN ends_with(name, '-new') THEN 'name_new'
        WHEN contains(lower(brand_name), 'pre-prod') THEN 'brand_pre_prod' ELSE 'passed' END AS outcome,
    count(*) AS row_count, count(DISTINCT forecourt_id) AS stations
FROM (SELECT *, lower(coalesce(trading_name, brand_name)) AS name FROM station_updates)
GROUP BY ALL
