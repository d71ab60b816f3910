"""I/O for CSV extracts, Parquet tables, JSON documents and scratch storage."""
