"""Delete runs of lines that an earlier document, or an earlier part of the same one, already has.

Winnowing over line hashes: in every window of successive lines the smallest line hash is a
fingerprint, so two texts that share a run of that length are sure to share a fingerprint at the same
place of it. Positions with equal fingerprints are joined, each match is extended to the lines on
both sides as far as whole windows agree, and runs that are found again later are deleted. Runs of fewer lines
than a window have no fingerprint; those with many words are compared by the hash of the whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import SPACE, word_count
from tessera.session import shared_dir


def _window_starts(around: Column, window: int) -> Column:
    """Offsets at which whole windows start in the array ``around``."""
    return F.when(F.size(around) >= window, F.sequence(F.lit(0), F.size(around) - window)).otherwise(F.array().cast("array<int>"))


def fingerprints(lines: DataFrame, window: int) -> DataFrame:
    """The winnowed positions of each row's ``_hashes``: ``at``, ``fingerprint``, ``first`` and ``around``.

    ``around`` holds the hashes from line ``first`` on, as far as windows that contain the position reach.
    """
    hashes = F.col("_hashes")

    def place(h: Column, i: Column) -> Column:
        first = F.greatest(i - (window - 1), F.lit(0))
        return F.struct(i.alias("at"), h.alias("fingerprint"), first.alias("first"), F.slice(hashes, first + 1, i - first + window).alias("around"))

    def smallest(x: Column) -> Column:
        return F.exists(_window_starts(x["around"], window), lambda k: F.array_min(F.slice(x["around"], k + 1, window)) == x["fingerprint"])

    return lines.select("id", "text_key", F.explode(F.filter(F.transform(hashes, place), smallest)).alias("_mark")).select("id", "text_key", "_mark.*")


def repeated_runs(lines: DataFrame, window: int, long_line: int) -> DataFrame:
    """Runs (``id``, ``text_key``, ``start``, ``length``) that occur earlier in the order of ids and lines."""
    shared_dir(lines.sparkSession)
    marks = fingerprints(lines, window).checkpoint()
    met = marks.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    around, fingerprint = F.col("around"), F.col("fingerprint")
    holding = F.filter(_window_starts(around, window), lambda k: F.array_min(F.slice(around, k + 1, window)) == fingerprint)
    extended = F.transform(holding, lambda k: F.struct((F.col("first") + k).alias("start"), F.lit(window).alias("length"), F.xxhash64(F.slice(around, k + 1, window)).alias("run")))
    runs = marks.join(met, "fingerprint").select("id", "text_key", F.explode(extended).alias("_run")).select("id", "text_key", "_run.*")

    def short(span: int) -> Column:
        """All runs of ``span`` lines with their ``words``, which are null past the last line."""

        def run(n: Column, i: Column) -> Column:
            held = sum((F.get("_words", i + k) for k in range(1, span)), n)
            return F.struct(i.alias("start"), F.lit(span).alias("length"), F.xxhash64(F.slice("_hashes", i + 1, span)).alias("run"), held.alias("words"))

        return F.filter(F.transform("_words", run), lambda x: x["words"] >= long_line)

    if window > 1:
        counted = lines.withColumn("_words", F.transform("_lines", word_count))
        wordy = counted.select("id", "text_key", F.explode(F.concat(*(short(span) for span in range(1, window)))).alias("_run"))
        runs = runs.unionByName(wordy.select("id", "text_key", "_run.*").drop("words"))
    place = F.struct("id", "text_key", "start")
    seen = runs.groupBy("run", "length").agg(F.min(place).alias("_seen"), F.max(place).alias("_last")).where("_seen < _last").drop("_last")
    return runs.join(seen, ["run", "length"]).where(place > F.col("_seen")).select("id", "text_key", "start", "length")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", window: int = 3, long_line: int = 50) -> DataFrame:
    """One row per document: ``id``, ``text`` without repeated runs, ``n_lines`` and ``n_removed`` lines.

    A run is ``window`` successive lines, or fewer that together hold ``long_line`` words or more. Its first
    occurrence in the order of ids and lines stays, every later one goes. Lines are compared without white
    space at their ends; lines without a word are neither compared, counted nor removed. Null text stays null
    with no lines. Rows with the same id and text count as one document, and each gets its result;
    null ids come first. Other columns are ignored; an empty table gives an empty table.
    """
    base = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).withColumn("text_key", F.xxhash64("text"))
    lines = base.withColumn("_lines", F.filter(F.transform(F.split("text", "\n"), lambda x: F.trim(x, F.lit(SPACE))), lambda x: x != ""))
    lines = lines.where("text is not null").withColumn("_hashes", F.transform("_lines", lambda x: F.xxhash64(x)))
    runs = repeated_runs(lines, window, long_line)
    covered = F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)))
    gone = runs.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key")).agg(F.array_distinct(covered).alias("_gone"))
    out = base.join(gone, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")

    raw = F.col("_raw")
    out = out.withColumn("_raw", F.split("text", "\n"))
    out = out.withColumn("_places", F.filter(F.transform(raw, lambda x, i: F.when(F.trim(x, F.lit(SPACE)) != "", i)), lambda i: i.isNotNull()))
    drop = F.transform(F.coalesce("_gone", F.array().cast("array<int>")), lambda i: F.get("_places", i))
    left = F.array_except(F.sequence(F.lit(0), F.size(raw) - 1), drop)
    return out.select(
        "id",
        F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(raw, i)), "\n")).alias("text"),
        F.coalesce(F.greatest(F.size("_places"), F.lit(0)), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.greatest(F.size("_gone"), F.lit(0)), F.lit(0)).cast("bigint").alias("n_removed"),
    )
