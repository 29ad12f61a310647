SELECT f.postcode AS sent, literal AS postcode
FROM typed_feed f
LEFT JOIN literal_postcode_of c ON c.sent = f.postcode
