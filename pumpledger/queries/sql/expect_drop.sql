SELECT *
FROM station_updates
WHERE NOT regexp_matches(coalesce(trading_name, brand_name), '(?i)preprod|-new$')
    AND regexp_matches(brand_name, '(?i)pre-prod') IS NOT TRUE
