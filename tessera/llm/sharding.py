"""Shuffle a table uniformly into shards whose row counts differ by one at most.

How many rows each input file sends to each shard is drawn first, exactly, from the multivariate
hypergeometric distribution that a uniform shuffle would follow. A file's rows are then put in random
order and cut by these counts, exchanged, and put in random order again inside their shard. Both orders are
keyed permutations that every row evaluates for itself, so no task holds a file or a shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: NumPy draws hypergeometric counts for fewer rows than this at once.
DRAW_ROWS = 900_000_000
#: Input files whose counts are sent to every task (at most 13 MB for 40 shards); those of more are joined by shuffling.
SMALL_TABLE = 20_000


def scramble(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudo-random permutation of ``range(size)`` for each ``key``, evaluated at ``index``.

    Four Feistel rounds on the smallest even number of bits that holds ``size``; values that land
    outside the range go round again.
    """
    index, size, key = (np.asarray(x, np.uint64) for x in (index, size, key))
    half = (np.ceil(np.log2(np.maximum(size, 2).astype(np.float64) + 1) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.copy(), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            f = (right + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15) ^ k * np.uint64(0xC2B2AE3D27D4EB4F)
            f = (f ^ (f >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((f ^ (f >> np.uint64(32))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def draw_counts(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each file (one row of the matrix) sends to each shard (one column), summing to equal shards."""
    rng = np.random.default_rng(seed)
    counts, first, at = np.zeros((len(rows), shards), np.int64), 0, 0
    while at < len(rows):
        end, total = at + 1, rows[at]
        while end < len(rows) and total + rows[end] < DRAW_ROWS:
            total, end = total + rows[end], end + 1
        room = np.full(shards, total // shards)
        room[(first + np.arange(total % shards)) % shards] += 1
        first += total % shards
        for i in range(at, end):
            counts[i] = rng.multivariate_hypergeometric(room, rows[i], method="marginals")
            room -= counts[i]
        at = end
    return counts


def shuffle_into_shards(table: DataFrame, shards: int, seed: int = 29, rows_per_task: int = 1_000_000) -> DataFrame:
    """``table`` with the columns ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard), in that order.

    ``table`` must be read from Parquet files, whose names and row numbers identify its rows
    whatever tasks read them and however often; reruns give the same shards. Values don't matter: nulls and
    repeated rows are rows like any other. Columns named ``shard`` or ``slot`` are replaced. An empty
    table gives an empty one. The driver holds a row of ``shards`` counts per input file.
    """
    spark = table.sparkSession
    placed = table.drop("shard", "slot").select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = sorted((r["_file"], r["count"]) for r in placed.groupBy("_file").count().collect())
    counts = draw_counts([n for _, n in files], shards, seed)
    before = np.cumsum(counts, axis=0) - counts
    ends = np.cumsum(counts, axis=1)
    matrix = [(f, i, n, ends[i].tolist(), before[i].tolist()) for i, (f, n) in enumerate(files)]
    plan = spark.createDataFrame(matrix, "_file string, _number bigint, _rows bigint, _ends array<bigint>, _before array<bigint>")
    plan = F.broadcast(plan) if len(files) <= SMALL_TABLE else plan
    sizes = F.array(*(F.lit(int(n)) for n in counts.sum(axis=0)))

    @F.pandas_udf("bigint")
    def permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(scramble(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    out = placed.join(plan, "_file").withColumn("_place", permuted("_row", "_rows", F.col("_number") * 2 + seed * 1_000_003))
    out = out.withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_place"))))
    inside = F.col("_place") - F.when(F.col("shard") > 0, F.get("_ends", F.col("shard") - 1)).otherwise(0)
    out = out.withColumn("_arrival", F.get("_before", F.col("shard")) + inside)
    out = out.withColumn("slot", permuted("_arrival", F.get(sizes, F.col("shard")), F.col("shard") * 2 + 1 + seed * 1_000_003))
    out = out.drop("_file", "_row", "_number", "_rows", "_ends", "_before", "_place", "_arrival")
    out = out.withColumn("_block", F.floor(F.col("slot") / rows_per_task))
    return out.repartition("shard", "_block").sortWithinPartitions("shard", "slot").drop("_block")
