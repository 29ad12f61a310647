SELECT f.postcode AS sent, cleaned AS postcode
FROM typed_feed f
LEFT JOIN clean_postcode_of c ON c.sent = f.postcode
