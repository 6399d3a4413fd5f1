"""Readers and writers: raw Parquet tables, delivered CSV lines, TSV staging, JDBC."""
