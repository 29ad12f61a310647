SELECT column_name, column_value, count(*) AS estimated_rows,
    (SELECT count(*) FROM price_feed) AS total_rows
FROM price_feed UNPIVOT (column_value FOR column_name IN (node_id, postcode, brand_name))
WHERE column_value <> ''
GROUP BY column_name, column_value
HAVING count(*) * 100 >= (SELECT count(*) FROM price_feed)
