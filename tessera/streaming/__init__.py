"""Structured Streaming jobs over rating events read from a folder of Parquet files."""
