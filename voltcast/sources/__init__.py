"""Readers and writers: the session export, Parquet tables, reports and notices."""
