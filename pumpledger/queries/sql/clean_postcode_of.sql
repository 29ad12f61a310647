-- Each postcode text of the feed and the lookup, with its cleaned form.
SELECT sent,
    CASE WHEN length(packed) >= 5 THEN packed[:-4] || ' ' || packed[-3:] ELSE nullif(packed, '') END
        AS cleaned
FROM (
    SELECT postcode AS sent, upper(regexp_replace(postcode, '[ \t\n\v\f\r]', '', 'g')) AS packed
    FROM (SELECT postcode FROM price_feed UNION SELECT postcode FROM postcode_loads)
)
