SELECT COLUMNS('_timestamp$') FROM typed_feed
