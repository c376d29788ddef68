"""Readers and writers: the Parquet tables and the delimited text formats they arrive in."""
