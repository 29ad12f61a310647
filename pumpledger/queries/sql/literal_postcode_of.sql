-- Each postcode text of the feed, with its form under the legacy rule.
SELECT sent, upper(CASE
    WHEN regexp_matches(trim(sent, ' '), '[ \t\n\v\f\r]') THEN sent
    WHEN length(sent) = 2 THEN ' ' || sent[2]
    WHEN length(sent) < 4 THEN ' ' || sent
    ELSE sent[:-4] || ' ' || sent[-4:-2] END) AS literal
FROM (SELECT DISTINCT postcode AS sent FROM price_feed WHERE postcode <> '')
