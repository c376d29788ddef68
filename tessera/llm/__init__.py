"""Operators for preparing text corpora: deduplication, filtering, extraction, mixing and encoding."""
