SELECT DISTINCT * FROM typed_feed
