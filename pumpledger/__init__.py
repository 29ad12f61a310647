"""Spark pipelines that turn fuel-price feeds into clean, versioned tables and market metrics."""

__version__ = "0.1.0"
