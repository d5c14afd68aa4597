"""Readers: declared source schemas, table scans, JDBC ranges and JSON payload ingest."""
