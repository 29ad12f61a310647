"""Models trained on station and price records."""
