"""Readers and writers: Parquet tables, range scans, the FX topic, JDBC, CSV."""
