"""I/O for Parquet tables, NDJSON, JSON array dumps and scratch space."""
