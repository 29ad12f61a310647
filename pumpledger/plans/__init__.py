"""Fuel-price datasets and reports, defined as DataFrame transformations."""
