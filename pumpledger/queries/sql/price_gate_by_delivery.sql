SELECT landed_at, count(*) AS row_count, count(bad) AS violations,
    min(bad) AS lowest_bad, max(bad) AS highest_bad, count(bad) = 0 AS accepted,
    if(count(bad) = 0, count(*), 0) AS published_rows
FROM (SELECT landed_at, if(price < 50 OR price > 500, price, NULL) AS bad FROM price_reports)
GROUP BY landed_at
