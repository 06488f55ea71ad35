"""Readers and writers for Parquet, CSV, JDBC and the tables persisted between job runs."""
