SELECT nullif(COLUMNS(* EXCLUDE (landed_at)), ''), landed_at FROM price_feed
