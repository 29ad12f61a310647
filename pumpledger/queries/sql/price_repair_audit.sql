SELECT fuel_type_code, branch, count(*) AS prices, min(sent) AS min_original, max(sent) AS max_original,
    avg(pence) AS mean_repaired,
    count(*) FILTER (pence NOT BETWEEN 50 AND 500) AS gate_failures,
    -- The legacy divisor of a huge price is 0, 1 or 2, so the result is never in range.
    count(*) FILTER (branch = 'huge' OR pence NOT BETWEEN 50 AND 500) AS literal_failures
FROM (
    SELECT unnest(['E5', 'E10', 'B7P', 'B7S', 'B10', 'HVO']) AS fuel_type_code,
        unnest([e5, e10, b7p, b7s, b10, hvo]) AS sent
    FROM bronze_prices
)
JOIN repair_of USING (sent)
GROUP BY ALL
