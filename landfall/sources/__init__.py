"""I/O for CSV extracts, Parquet tables, reports and scratch storage."""
