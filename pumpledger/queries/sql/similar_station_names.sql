WITH names AS (
    SELECT DISTINCT postcode, reported_name AS name,
        lower(regexp_replace(reported_name, '[^A-Za-z0-9]', '', 'g')) AS plain
    FROM feed_sightings
    WHERE plain <> ''
)
SELECT a.postcode, a.name AS name_a, b.name AS name_b, levenshtein(a.plain, b.plain)::INT AS edits
FROM names a
JOIN names b ON a.postcode = b.postcode AND a.name < b.name
WHERE edits <= 3
