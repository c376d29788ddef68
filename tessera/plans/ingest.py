"""Ingest jobs: read raw text files with a declared schema, keep rejects apart, write clean tables.

Each job takes the folder of input files and an output folder; it writes ``clean`` (Parquet) and,
where the format can reject lines, ``quarantine`` (Parquet, with the line and a reason), and
returns the clean table read back. With ``strict`` a line that does not fit stops the job before it
writes ``clean``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import write_table
from tessera.sources import formats


def _store(rows: DataFrame, rejects: DataFrame | None, out_dir: str, strict: bool = False) -> DataFrame:
    if rejects is not None:
        bad = write_table(rejects, f"{out_dir}/quarantine")
        if strict and (first := bad.first()):
            raise ValueError(f"{first.reason}: {first.line!r}; all lines that do not fit are in {out_dir}/quarantine")
    return write_table(rows, f"{out_dir}/clean")


def ingest_friend_lists(spark: SparkSession, input_path: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Adjacency files to ``user_id, friends, n_rejected``."""
    return _store(*formats.read_adjacency(spark, input_path), out_dir, strict)


def ingest_profiles(spark: SparkSession, input_path: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Ten-field profile CSV to typed profiles with ``birth_date``."""
    return _store(*formats.read_profiles(spark, input_path), out_dir, strict)


def ingest_ratings(spark: SparkSession, input_path: str, out_dir: str, sep: str = "::", strict: bool = False) -> DataFrame:
    """Rating records to clean typed ratings with ``rated_ts``."""
    return _store(*formats.read_ratings(spark, input_path, sep), out_dir, strict)


def ingest_movies(spark: SparkSession, input_path: str, out_dir: str, sep: str = "::", encoding: str = "UTF-8", strict: bool = False) -> DataFrame:
    """Catalogue records to ``movie_id, title, genres``."""
    return _store(*formats.read_items(spark, input_path, sep, encoding), out_dir, strict)


def ingest_raters(spark: SparkSession, input_path: str, out_dir: str, sep: str = ":") -> DataFrame:
    """Rater records to ``user_id, gender, age, occupation, zip`` (short rows padded with nulls)."""
    return _store(formats.read_delimited(spark, input_path, formats.RATER_SCHEMA, sep), None, out_dir)


def ingest_rating_groups(spark: SparkSession, input_path: str, out_dir: str) -> DataFrame:
    """Exported groups of ratings by movie back to ``user_id, movie_id, rating, rated_at``, one row per rating."""
    return _store(formats.read_rating_groups(spark, input_path), None, out_dir)


def ingest_movie_vectors(spark: SparkSession, input_path: str, out_dir: str, width: int = 40, strict: bool = False) -> DataFrame:
    """Dense vector rows to ``movie_id, features``."""
    return _store(*formats.read_dense_matrix(spark, input_path, width), out_dir, strict)


def ingest_specimens(spark: SparkSession, input_path: str, out_dir: str, n_features: int = 9, strict: bool = False) -> DataFrame:
    """Labelled numeric rows to ``sample_id, f1..f9, label``."""
    return _store(*formats.read_labelled(spark, input_path, n_features), out_dir, strict)
