"""Readers and writers: raw Parquet tables, JSON and CSV zones, JDBC and the contact API."""
