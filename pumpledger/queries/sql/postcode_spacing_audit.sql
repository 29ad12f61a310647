SELECT sent AS raw_postcode, row_count, cleaned AS repaired, literal,
    (cleaned IN (SELECT postcode FROM gold_postcodes)) IS TRUE AS repaired_known,
    (literal IN (SELECT postcode FROM gold_postcodes)) IS TRUE AS literal_known
FROM (SELECT postcode AS sent, count(*) AS row_count FROM price_feed GROUP BY ALL)
JOIN clean_postcode_of USING (sent)
JOIN literal_postcode_of USING (sent)
