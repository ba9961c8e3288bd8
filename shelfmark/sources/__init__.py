"""Readers and writers for snapshot files, Parquet tables, the catalog, CSV and the run log."""
