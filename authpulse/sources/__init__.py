"""Data I/O: declared schemas, Parquet inputs, CSV ingestion and published tables."""
