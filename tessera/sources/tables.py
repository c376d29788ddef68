"""Load the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import parts_for

TABLES = (
    "friend_lists",
    "profiles",
    "movies",
    "raters",
    "movie_ratings",
    "movie_vectors",
    "specimens",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """The table ``name`` of ``data_dir`` (``<data_dir>/<name>.parquet``).

    A Parquet row group is read by one task. With ``spread``, the rows are spread round-robin over at least as many
    partitions as the session's default parallelism, and at most about 20,000 rows each, for tables whose
    rows carry heavy per-row work (long text to parse into many rows). A scan that has as many splits
    is left alone. Filters and column pruning still apply at the scan, below the spreading step.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        want = max(spark.sparkContext.defaultParallelism, parts_for(df, 20_000))
        if df.rdd.getNumPartitions() < want:
            df = df.repartition(want)
    return df
