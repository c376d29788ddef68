"""Rating-site jobs over ``movies``, ``movie_ratings`` and ``raters``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import rating_history as history
from tessera.operators import ratings as r
from tessera.session import complete_children, run_dir, write_lines, write_table
from tessera.sources.tables import load


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, n) for n in names]


def lowest_rated_audience_job(spark, data_dir, genres="Action|War", gender="F", age_lo=20, age_hi=35, zip_pattern="1.*") -> DataFrame:
    """Raters of a demographic who rated the worst-rated movie(s) of an exact genre combination."""
    movies, ratings, raters = _t(spark, data_dir, "movies", "movie_ratings", "raters")
    return r.lowest_rated_audience(movies, ratings, raters, genres, gender, age_lo, age_hi, zip_pattern)


def lowest_rated_audience_by_genre_job(spark, data_dir, gender="F", age_lo=20, age_hi=35, zip_pattern="1.*") -> DataFrame:
    """The lowest-rated-audience job for every distinct genre combination at once."""
    movies, ratings, raters = _t(spark, data_dir, "movies", "movie_ratings", "raters")
    return r.lowest_rated_audience_by_genre(movies, ratings, raters, gender, age_lo, age_hi, zip_pattern)


def genre_lowest_rated_movies_job(spark, data_dir, genres="Action|War") -> DataFrame:
    """Movies of an exact genre combination tied at the lowest average rating."""
    movies, ratings = _t(spark, data_dir, "movies", "movie_ratings")
    return r.genre_lowest_rated_movies(movies, ratings, genres)


def raters_in_demographic_job(spark, data_dir, gender="F", age_lo=20, age_hi=35, zip_pattern="1.*") -> DataFrame:
    """Raters matching a gender, a strict age range and a whole-string zip pattern."""
    (raters,) = _t(spark, data_dir, "raters")
    return r.raters_in_demographic(raters, gender, age_lo, age_hi, zip_pattern).select("user_id")


def movie_rating_groups_job(spark, data_dir, n=5) -> DataFrame:
    """The n lowest movie keys with their bags of catalogue and rating rows."""
    movies, ratings = _t(spark, data_dir, "movies", "movie_ratings")
    return r.movie_rating_groups(movies, ratings, n)


def export_rating_groups_job(spark, data_dir, n=5, out_dir=None) -> DataFrame:
    """The grouped rows of ``movie_rating_groups`` as tuple-syntax lines in a text folder."""
    out = out_dir or run_dir(spark, "export_rating_groups")
    movies, ratings = _t(spark, data_dir, "movies", "movie_ratings")
    return write_lines(r.rating_group_lines(r.movie_rating_groups(movies, ratings, n)), f"{out}/groups")


def movie_rating_cogroup_job(spark, data_dir) -> DataFrame:
    """Full cogroup of catalogue and ratings by movie, summarised per key."""
    movies, ratings = _t(spark, data_dir, "movies", "movie_ratings")
    return r.movie_rating_cogroup(movies, ratings)


def genre_listing_job(spark, data_dir, suffix="") -> DataFrame:
    """Each movie with genres, with its numbered genre text plus a suffix."""
    (movies,) = _t(spark, data_dir, "movies")
    return r.genre_listing(movies, suffix)


def enumerate_genres_job(spark, data_dir) -> DataFrame:
    """The numbered genre text of every movie."""
    (movies,) = _t(spark, data_dir, "movies")
    return r.enumerate_genres(movies)


def movie_genre_pairs_job(spark, data_dir) -> DataFrame:
    """One row per movie and parsed genre name."""
    (movies,) = _t(spark, data_dir, "movies")
    return r.movie_genre_pairs(movies)


def first_movies_per_genre_job(spark, data_dir, n=5) -> DataFrame:
    """The first n movies by id of each genre."""
    (movies,) = _t(spark, data_dir, "movies")
    return r.first_movies_per_genre(movies, n)


def genre_average_ratings_job(spark, data_dir) -> DataFrame:
    """Ratings count and mean stars per genre."""
    movies, ratings = _t(spark, data_dir, "movies", "movie_ratings")
    return r.genre_average_ratings(movies, ratings)


def demographic_genre_ratings_job(spark, data_dir) -> DataFrame:
    """Mean stars per gender, age bucket and genre."""
    movies, ratings, raters = _t(spark, data_dir, "movies", "movie_ratings", "raters")
    return r.demographic_genre_ratings(movies, ratings, raters)


def movie_average_ratings_job(spark, data_dir) -> DataFrame:
    """Ratings count, mean stars and invalid-star count of every rated movie."""
    (ratings,) = _t(spark, data_dir, "movie_ratings")
    return r.movie_average_ratings(ratings)


def rating_matrix_counts_job(spark, data_dir) -> DataFrame:
    """Size of the rating matrix."""
    (ratings,) = _t(spark, data_dir, "movie_ratings")
    return r.rating_matrix_counts(ratings)


def rater_activity_job(spark, data_dir) -> DataFrame:
    """Per-rater activity over valid ratings."""
    (ratings,) = _t(spark, data_dir, "movie_ratings")
    return r.rater_activity(ratings)


def monthly_rating_counts_job(spark, data_dir) -> DataFrame:
    """Ratings, raters and mean stars per UTC calendar month."""
    (ratings,) = _t(spark, data_dir, "movie_ratings")
    return r.monthly_rating_counts(ratings)


def rating_quality_report_job(spark, data_dir) -> DataFrame:
    """Validation counts over the raw ratings."""
    ratings, raters, movies = _t(spark, data_dir, "movie_ratings", "raters", "movies")
    return r.rating_quality_report(ratings, raters, movies)


def latest_ratings_job(spark, data_dir, table_dir=None) -> DataFrame:
    """Merge the rating events into the current-rating table kept under ``table_dir``.

    The table is versioned: each run reads the newest finished version ``v=<n>-<id>`` (if any),
    upserts the events of source files that no earlier run has taken, by (user_id, movie_id), and writes version
    n+1, which it returns. ``files-<id>`` lists the files that a version holds, so a run without new
    files changes nothing. Older versions stay in place for readers still using them.
    """
    (ratings,) = _t(spark, data_dir, "movie_ratings")
    base = table_dir or run_dir(spark, "latest_ratings")
    done = complete_children(spark, base, "v=")
    files = set(ratings.inputFiles())
    if not done:
        version, updates = 0, r.latest_events(ratings)
    else:
        version, last = int(done[-1][2:].split("-")[0]), done[-1].split("-", 1)[1]
        current = spark.read.parquet(f"{base}/{done[-1]}")
        taken = {row[0] for row in spark.read.parquet(f"{base}/files-{last}").collect()}
        if files <= taken:
            return current
        updates = r.upsert_latest(current, r.latest_events(spark.read.parquet(*sorted(files - taken))))
        files |= taken
    run = uuid.uuid4().hex[:12]
    write_table(spark.createDataFrame([(f,) for f in sorted(files)], "file string"), f"{base}/files-{run}")
    return write_table(updates, f"{base}/v={version + 1:06d}-{run}")


def approx_distinct_raters_per_movie_job(spark, data_dir) -> DataFrame:
    """Estimated distinct raters per movie."""
    (ratings,) = _t(spark, data_dir, "movie_ratings")
    return r.approx_distinct_raters_per_movie(ratings)


def approx_top_movies_job(spark, data_dir, k=20) -> DataFrame:
    """The k most-rated movies."""
    (ratings,) = _t(spark, data_dir, "movie_ratings")
    return r.top_movies(ratings, k)


def approx_rating_median_by_genre_job(spark, data_dir) -> DataFrame:
    """Median and 90th percentile of stars per genre."""
    movies, ratings = _t(spark, data_dir, "movies", "movie_ratings")
    return r.genre_rating_quantiles(movies, ratings)


def rating_histogram_by_movie_job(spark, data_dir) -> DataFrame:
    """Count of each star value per movie over valid ratings."""
    (ratings,) = _t(spark, data_dir, "movie_ratings")
    return r.rating_histogram(ratings)


def rater_genre_affinity_job(spark, data_dir) -> DataFrame:
    """Per rater and genre: valid ratings and mean stars."""
    movies, ratings = _t(spark, data_dir, "movies", "movie_ratings")
    return r.rater_genre_affinity(movies, ratings)


def ratings_against_average_job(spark, data_dir) -> DataFrame:
    """Every valid rating beside the number and average of its movie's earlier ones."""
    (ratings,) = _t(spark, data_dir, "movie_ratings")
    return history.ratings_against_average(ratings)


PERIODS = (("2016-01", "2016-12"), ("2017-11", "2018-02"), ("2019-06", "2019-06"), ("2016-01", "2019-12"))


def movie_audience_by_period_job(spark, data_dir, periods=PERIODS, summary_dir: str | None = None) -> DataFrame:
    """About how many different raters every movie had in each period.

    The monthly summary is written to ``summary_dir``, which must be new; ``history.audience_by_period`` answers later questions
    from it without the ratings.
    """
    (ratings,) = _t(spark, data_dir, "movie_ratings")
    audiences = write_table(history.monthly_audiences(ratings), summary_dir or run_dir(spark, "monthly_audiences"))
    return history.audience_by_period(audiences, periods)
