"""Readers and writers: Parquet tables, the landed CSV feed, catalog tables and JDBC."""
