"""Rating events as a stream.

The source is a folder of Parquet files with the ``movie_ratings`` columns, read with a declared
schema (``file_glob`` picks the files). Each ``run_*`` job runs with ``availableNow``: it processes
what is in the folder, in as many micro-batches as ``max_files_per_trigger`` gives, and stops.
Each ``start_*`` twin keeps running on a processing-time trigger and returns the query handle.
Progress and state live in the checkpoint folder, so a rerun continues where the last one stopped
and picks up files that arrived since.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import complete_children, write_once

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at bigint"

#: Settings with which a stream keeps its state on the executors' disks, in bounded memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def rating_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the rating files in ``source_dir``."""
    reader = spark.readStream.schema(RATINGS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def rejection_reason() -> F.Column:
    """Why a rating row is invalid: the first of rating_null, rating_out_of_range, rated_at_null."""
    r = F.col("rating")
    return (
        F.when(r.isNull(), F.lit("rating_null"))
        .when((r < 1) | (r > 5), F.lit("rating_out_of_range"))
        .when(F.col("rated_at").isNull(), F.lit("rated_at_null"))
    )


def run_quarantine(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Route every rating row to ``status=clean`` or ``status=quarantine`` (with ``reason``).

    One file sink, partitioned by status, so each input row lands in exactly one side exactly
    once: the sink commits files through its metadata log together with the source offsets.
    """
    _launch(_quarantine_writer(spark, source_dir, out_dir, checkpoint_dir, file_glob, max_files_per_trigger), None).awaitTermination()


def _quarantine_writer(spark, source_dir, out_dir, checkpoint_dir, file_glob, max_files_per_trigger):
    routed = rating_stream(spark, source_dir, file_glob, max_files_per_trigger).withColumn("reason", rejection_reason())
    routed = routed.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    return (
        routed.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("status")
    )


def _launch(writer, trigger_interval: str | None) -> StreamingQuery:
    """Start ``writer`` until the folder is drained (``None``) or on a processing-time trigger."""
    if trigger_interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger_interval).start()


def start_quarantine(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger_interval: str = "1 minute",
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """``run_quarantine`` as a long-running query picking up new files every ``trigger_interval``."""
    return _launch(_quarantine_writer(spark, source_dir, out_dir, checkpoint_dir, file_glob, max_files_per_trigger), trigger_interval)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state on disk. One that goes on from a checkpoint keeps it as it did before."""
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined rows written by ``run_quarantine`` so far."""
    return spark.read.parquet(out_dir).where(F.col("status") == "quarantine").select(
        "user_id", "movie_id", "rating", "rated_at", "reason"
    )


def clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean rows written by ``run_quarantine`` so far."""
    return spark.read.parquet(out_dir).where(F.col("status") == "clean").select("user_id", "movie_id", "rating", "rated_at")


def _write_changes(table_dir: str):
    """Keep the rows that each micro-batch changed in a folder of their own, written once."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"b={batch_id:09d}"
        if not complete_children(batch.sparkSession, table_dir, f"{name}-"):  # else it was applied before a restart
            write_once(batch, table_dir, name)

    return apply


def _changes(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    done = complete_children(spark, table_dir, "b=")
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{table_dir.rstrip('/')}/{name}" for name in done))


def run_movie_averages(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep running count and star sum per movie over valid rows, upserted into ``table_dir``.

    The aggregation state is checkpointed; every micro-batch emits the movies it changed
    (update mode) and ``foreachBatch`` writes these rows only. A batch replayed after a restart
    finds its rows already written and skips.
    """
    _launch(_averages_writer(spark, source_dir, table_dir, checkpoint_dir, file_glob, max_files_per_trigger), None).awaitTermination()


def _averages_writer(spark, source_dir, table_dir, checkpoint_dir, file_glob, max_files_per_trigger):
    valid = rating_stream(spark, source_dir, file_glob, max_files_per_trigger).where(
        (F.col("rating") >= 1) & (F.col("rating") <= 5)
    )
    agg = valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum"))
    return agg.writeStream.outputMode("update").foreachBatch(_write_changes(table_dir)).option("checkpointLocation", checkpoint_dir)


def start_movie_averages(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    trigger_interval: str = "1 minute",
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """``run_movie_averages`` as a long-running query picking up new files every ``trigger_interval``."""
    return _launch(_averages_writer(spark, source_dir, table_dir, checkpoint_dir, file_glob, max_files_per_trigger), trigger_interval)


def movie_averages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The running averages as of the last micro-batch: ``movie_id, n_ratings, avg_rating``.

    Counts only grow, so a movie's newest row is the one with the largest count.
    """
    rows = _changes(spark, table_dir, "movie_id bigint, n_ratings bigint, rating_sum bigint")
    newest = rows.groupBy("movie_id").agg(F.max("n_ratings").alias("n_ratings"), F.max_by("rating_sum", "n_ratings").alias("rating_sum"))
    return newest.select("movie_id", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"))


def daily_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The daily counts as of the last micro-batch, open days included: ``day, movie_id, n_ratings``."""
    rows = _changes(spark, table_dir, "day date, movie_id bigint, n_ratings bigint")
    return rows.groupBy("day", "movie_id").agg(F.max("n_ratings").alias("n_ratings"))


def run_daily_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 days",
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Daily rating counts per movie by event time; read them with ``daily_counts``.

    Every micro-batch writes the counts that it changed, so days still open are there too. The
    watermark trails the newest ``rated_at`` seen by ``lateness``; then a day's state goes. Rows older than the watermark are dropped; Spark judges lateness
    against the watermark as of the previous micro-batch, so a row is dropped once the watermark
    has been past it for a whole batch.
    """
    start_daily_counts(spark, source_dir, out_dir, checkpoint_dir, lateness, None, file_glob, max_files_per_trigger).awaitTermination()


def _daily_writer(spark, source_dir, out_dir, checkpoint_dir, lateness, file_glob, max_files_per_trigger):
    events = rating_stream(spark, source_dir, file_glob, max_files_per_trigger).where(F.col("rated_at").isNotNull())
    events = events.withColumn("event_time", F.timestamp_seconds("rated_at")).withWatermark("event_time", lateness)
    counts = events.groupBy(F.window("event_time", "1 day").alias("w"), "movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    # The UTC calendar day of the window, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / F.lit(86400)).cast("int"))
    out = counts.select(day.alias("day"), "movie_id", "n_ratings")
    return out.writeStream.outputMode("update").foreachBatch(_write_changes(out_dir)).option("checkpointLocation", checkpoint_dir)


def start_daily_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 days",
    trigger_interval: str | None = "1 minute",
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """``run_daily_counts`` as a long-running query picking up new files every ``trigger_interval``.

    The state has a row for every movie and open day, nearly as many as there are ratings, so it is kept on disk.
    """
    writer = _daily_writer(spark, source_dir, out_dir, checkpoint_dir, lateness, file_glob, max_files_per_trigger)
    with _state_on_disk(spark):
        return _launch(writer, trigger_interval)
