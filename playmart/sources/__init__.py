"""I/O for hit files, Parquet tables, leases and the shared scratch directory."""
