"""Readers and writers for Parquet tables, CSV files, supplier extracts and versioned tables."""
