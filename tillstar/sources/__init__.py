"""I/O for Parquet tables, CSV exports, relational databases and published tables."""
