"""Readers and writers: Parquet, CSV, JSON, text, catalog tables, JDBC and paginated APIs."""
