"""Readers and writers for CSV landing directories, the Parquet archive and stored tables."""
