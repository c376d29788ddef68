"""Jobs that keep state or read streams: split tables, repeated runs, and odd values at the edges."""

import pytest
from pyspark.sql import functions as F

from tessera.functions import birth_date_problem, whole_integer
from tessera.operators.cluster import cluster_members
from tessera.plans import ratings, streams
from tests.compare import rows_of_df


@pytest.fixture(scope="module")
def split_tables(spark, sf001, tmp_path_factory):
    """The rating table as a folder of three files, beside a table with a similar name."""
    out = str(tmp_path_factory.mktemp("tables"))
    table = spark.read.parquet(f"{sf001}/movie_ratings.parquet")
    table.repartition(3).write.parquet(f"{out}/movie_ratings.parquet")
    table.limit(50).write.parquet(f"{out}/movie_ratings_old.parquet")
    return out


def test_streams_read_folders_and_files_alike(spark, sf001, split_tables):
    for job in (streams.streaming_movie_averages_job, streams.streaming_rating_quarantine_job, streams.streaming_daily_counts_watermark_job):
        one = rows_of_df(job(spark, sf001))
        assert one and rows_of_df(job(spark, split_tables)) == one


def test_open_days_are_counted(spark, sf001):
    counted = streams.streaming_daily_counts_watermark_job(spark, sf001).agg(F.sum("n_ratings")).first()[0]
    assert counted == spark.read.parquet(f"{sf001}/movie_ratings.parquet").where("rated_at is not null").count()


def test_latest_ratings_takes_every_file_once(spark, split_tables, tmp_path):
    first = rows_of_df(ratings.latest_ratings_job(spark, split_tables, str(tmp_path)))
    assert rows_of_df(ratings.latest_ratings_job(spark, split_tables, str(tmp_path))) == first


def test_values_at_the_edges(spark):
    row = spark.createDataFrame([("5\n", "3/7/1985\n")], "n string, d string").select(whole_integer("n"), birth_date_problem("d")).first()
    assert tuple(row) == (None, "malformed")


def test_vectors_without_an_item_take_no_place(spark):
    assigned = spark.createDataFrame([(1, 0), (2, 0)], "movie_id bigint, cluster int")
    items = spark.createDataFrame([(2, "Two", "War")], "movie_id bigint, title string, genres string")
    assert [tuple(r) for r in cluster_members(assigned, items, 1).collect()] == [(0, 1, 2, "Two", "War")]
