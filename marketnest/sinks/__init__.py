"""Writers: Parquet concept snapshots, JSON-lines documents and search bulk-load files."""
