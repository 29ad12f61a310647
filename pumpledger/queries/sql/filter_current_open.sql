SELECT * FROM silver_forecourts WHERE end_at IS NULL AND NOT (temporary_closure OR permanent_closure)
