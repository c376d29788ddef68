"""Streaming jobs run to the end of the rating files of a data folder, returning their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import run_dir
from tessera.streaming import ratings as st


def _ratings(data_dir: str) -> str:
    """The rating table as a stream source: one file or a folder of files, and no neighbour of a similar name.

    A stream needs a folder or a pattern; this pattern matches one name only.
    """
    return f"{data_dir.rstrip('/')}/movie_ratings.parque[t]"


def streaming_rating_quarantine_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rating files, split clean rows from invalid ones, return the quarantine.

    ``out_dir`` holds ``routed`` (the sink) and ``checkpoint``; rerunning with the same
    ``out_dir`` resumes and neither loses nor repeats rows.
    """
    out = out_dir or run_dir(spark, "streaming_rating_quarantine")
    st.run_quarantine(spark, _ratings(data_dir), f"{out}/routed", f"{out}/checkpoint", max_files_per_trigger=max_files_per_trigger)
    return st.quarantined(spark, f"{out}/routed")


def streaming_movie_averages_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rating files into the running per-movie average table and return it."""
    out = out_dir or run_dir(spark, "streaming_movie_averages")
    st.run_movie_averages(spark, _ratings(data_dir), f"{out}/table", f"{out}/checkpoint", max_files_per_trigger=max_files_per_trigger)
    return st.movie_averages(spark, f"{out}/table")


def streaming_daily_counts_watermark_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, lateness: str = "2 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rating files into daily per-movie counts with a lateness watermark."""
    out = out_dir or run_dir(spark, "streaming_daily_counts")
    st.run_daily_counts(spark, _ratings(data_dir), f"{out}/counts", f"{out}/checkpoint", lateness, max_files_per_trigger=max_files_per_trigger)
    return st.daily_counts(spark, f"{out}/counts")
