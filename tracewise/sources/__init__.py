"""Readers: Parquet tables, CSV files, topic streams, stored pages, JDBC."""
