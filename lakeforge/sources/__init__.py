"""Readers and writers: Parquet tables, CSV, JDBC, layer tables, partitions."""
