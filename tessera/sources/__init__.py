"""Readers and writers: parquet feeds, delimited files, warehouse tables, JDBC."""
