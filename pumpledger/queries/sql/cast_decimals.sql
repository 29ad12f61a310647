SELECT latitude, longitude, e5, e10, b7p, b7s, b10, hvo FROM typed_feed
