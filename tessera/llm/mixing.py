"""Mix the sources of a corpus to target weights by repeating or thinning their documents.

Each source gets a target number of words; its documents are then emitted ``floor(rate)`` times,
plus one more copy with probability equal to the rate's fraction, where ``rate`` is the target over
the source's own words. The extra copy is drawn from a hash of the document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import word_count
from tessera.session import shared_dir


def numbered(df: DataFrame, by: list[Column], name: str) -> DataFrame:
    """``df`` with each row's position, from 0, in the global order ``by``.

    Rows are dealt by range and numbered inside each range, so no task sees all of them.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*by).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    before = ranged.groupBy("_range").count().select("_range", earlier.alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*by)) - 1
    return ranged.join(before, "_range").withColumn(name, place + F.col("_before")).drop("_range", "_before")


#: Sources whose targets are sent to every task; the targets of more are joined by shuffling.
SMALL_TABLE = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Targets of all sources from ``sizes`` (one row per source: ``source``, ``source_size``).

    Sources in code point order, null last, take the ``weights`` in turn and divide ``share`` times
    all sizes between them. A target stops at ``cap`` times its source's size; what it can't take is
    shared again by weight until no target is above its cap.
    """
    ordered = numbered(sizes, [F.col("source").asc_nulls_last()], "_place")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_place") % len(weights) + 1).cast("int"))
    table = ordered.select("source", "source_size", weight.alias("_weight"), (F.col("source_size") * float(cap)).alias("_cap")).checkpoint()
    wanted = table.agg(F.sum("source_size")).first()[0]
    level, full = 0.0, -1
    while wanted:
        capped = F.col("_cap") <= F.col("_weight") * level
        n, taken, rest = table.agg(
            F.count_if(capped), F.sum(F.when(capped, F.col("_cap")).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("_weight")))
        ).first()
        if n == full or not rest:
            break
        level, full = (wanted * float(share) - taken) / rest, n
    targets = table.select("source", "source_size", F.least("_cap", F.col("_weight") * level).alias("target"))
    return F.broadcast(targets) if table.count() <= SMALL_TABLE else targets


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    cap: float = 2.0,
    text: str = "text",
    source: str = "source",
    seed: int = 17,
) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` counts the text's words; null and empty texts have none. A source without any words gets
    target 0 and no copies. Null is a source of its own. Repeated rows draw alike. Other columns
    stay as they are, except one that is itself named ``mix``, which is replaced. An empty table
    gives an empty table. Use ``emit_copies`` to get the mixed corpus itself.
    """
    sizes = docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, cap).select(F.struct("source", "source_size", "target").alias("_target"))
    others = [F.col(c).cast("string") for c in docs.columns if c in ("doc_id", text, source)]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *others), 11) / float(1 << 53)
    own = F.struct(word_count(F.col(text)).alias("size"), draw.alias("draw"))
    joined = docs.drop("mix").withColumn("_own", own).join(targets, F.col(source).eqNullSafe(F.col("_target.source")), "left")
    rate = F.when(F.col("_target.source_size") > 0, F.col("_target.target") / F.col("_target.source_size")).otherwise(0.0)
    copies = F.floor(rate) + (F.col("_own.draw") < rate - F.floor(rate)).cast("bigint")
    mix = F.struct(F.col("_own.size"), F.col("_target.source_size"), F.col("_target.target"), copies.alias("copies"))
    return joined.withColumn("mix", mix).drop("_target", "_own")


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``mix_sources`` as often as it is taken, without the ``mix`` column."""
    return mixed.where("mix.copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).drop("_copy", "mix")
