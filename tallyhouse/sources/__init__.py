"""Readers and writers for CSV extracts, Parquet directories, warehouse layers and scratch tables."""
