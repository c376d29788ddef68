"""Rating operators over ``movie_ratings`` (user_id, movie_id, rating, rated_at), ``movies``
(movie_id, title, genres) and ``raters`` (user_id, gender, age, occupation, zip).

Skew: one movie holds about a tenth of all ratings and some raters are far busier than others.
Every aggregation here is a plain grouped aggregate, so Spark combines map-side before the
shuffle; reports that join ratings to genres or raters first shrink the ratings to one row per
(movie, ...) group, and only then join. Groups by rater barely shrink the ratings, so those rows are dealt
into partitions of a bounded size instead (``parts_for``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import enumerate_list, name_list
from tessera.operators.relational import cogroup
from tessera.session import parts_for, shared_dir
from tessera.sources.export import tuple_lines


def _valid() -> F.Column:
    """Stars 1 to 5."""
    return (F.col("rating") >= 1) & (F.col("rating") <= 5)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with stars 1 to 5 (repeats kept)."""
    return ratings.where(_valid())


def movie_genre_pairs(movies: DataFrame, sep: str = "|") -> DataFrame:
    """One row per movie and genre name: ``movie_id, position, genre`` (trimmed, empties dropped)."""
    return movies.select("movie_id", F.posexplode(name_list("genres", sep)).alias("pos", "genre")).select(
        "movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre"
    )


def movie_genres(movies: DataFrame, sep: str = "|") -> DataFrame:
    """Distinct (movie_id, genre) names of each movie."""
    return movies.select("movie_id", F.explode(F.array_distinct(name_list("genres", sep))).alias("genre"))


def enumerate_genres(movies: DataFrame, sep: str = "|") -> DataFrame:
    """``movie_id, genre_text``: the numbered genre text of every movie (null kept)."""
    return movies.select("movie_id", enumerate_list("genres", sep).alias("genre_text"))


def genre_listing(movies: DataFrame, suffix: str = "", sep: str = "|") -> DataFrame:
    """Movies with genres, each with its numbered genre text plus ``suffix``."""
    kept = movies.where(F.col("genres").isNotNull() & (F.col("genres") != ""))
    return kept.select("movie_id", "title", F.concat(enumerate_list("genres", sep), F.lit(suffix)).alias("genre_text"))


def first_movies_per_genre(movies: DataFrame, n: int = 5) -> DataFrame:
    """The first n movies by id of each genre name: ``genre, rank, movie_id, title``."""
    w = Window.partitionBy("genre").orderBy("movie_id")
    pairs = movies.select("movie_id", "title", F.explode(F.array_distinct(name_list("genres"))).alias("genre"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("genre", F.col("rank").cast("int"), "movie_id", "title")
    )


def movie_rating_sums(ratings: DataFrame) -> DataFrame:
    """Per movie over rows with non-null stars: ``movie_id, n, total, n_invalid``."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("rating").alias("total"),
            F.count_if(~_valid()).alias("n_invalid"),
        )
    )


def movie_average_ratings(ratings: DataFrame) -> DataFrame:
    """``movie_id, n_ratings, avg_rating, n_invalid`` of every movie with a non-null rating."""
    return movie_rating_sums(ratings).select(
        "movie_id",
        F.col("n").alias("n_ratings"),
        (F.col("total") / F.col("n")).alias("avg_rating"),
        F.col("n_invalid").cast("bigint"),
    )


def rows_at_min(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """All rows tied at the minimum of ``col`` (per ``by`` group when given).

    The minimum is joined back on its value, an equi-join; no ties are lost. ``df`` is read twice,
    so it is materialized once in the shared checkpoint folder first; pass an aggregated table
    (one row per movie, say), not raw events.
    """
    keys = by or []
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    mins = df.groupBy(*keys).agg(F.min(col).alias(col))
    return df.join(mins, [*keys, col])


def genre_lowest_rated_movies(movies: DataFrame, ratings: DataFrame, genres: str = "Action|War") -> DataFrame:
    """Movies whose genre text equals ``genres`` exactly, tied at the lowest average rating."""
    matching = movies.where(F.col("genres") == F.lit(genres)).select("movie_id", "title")
    rated = ratings.join(matching.select("movie_id"), "movie_id", "left_semi")
    avgs = movie_average_ratings(rated).join(matching, "movie_id").select("movie_id", "title", "avg_rating")
    return rows_at_min(avgs, "avg_rating").select("movie_id", "title", "avg_rating")


def raters_in_demographic(raters: DataFrame, gender: str = "F", age_lo: int = 20, age_hi: int = 35, zip_pattern: str = "1.*") -> DataFrame:
    """Raters with exactly this gender, age strictly inside the bounds and the whole zip matching."""
    return raters.where(
        (F.col("gender") == F.lit(gender))
        & (F.col("age") > age_lo)
        & (F.col("age") < age_hi)
        & F.col("zip").rlike(f"^(?:{zip_pattern})\\z")
    )


def lowest_rated_audience(
    movies: DataFrame,
    ratings: DataFrame,
    raters: DataFrame,
    genres: str = "Action|War",
    gender: str = "F",
    age_lo: int = 20,
    age_hi: int = 35,
    zip_pattern: str = "1.*",
) -> DataFrame:
    """Raters of a demographic who rated the worst-rated movie(s) of a genre combination.

    One ``user_id`` row per surviving rating row, so a rater repeats once per such row.
    """
    worst = genre_lowest_rated_movies(movies, ratings, genres).select("movie_id")
    rows = ratings.where(F.col("rating").isNotNull()).join(worst, "movie_id", "left_semi")
    audience = raters_in_demographic(raters, gender, age_lo, age_hi, zip_pattern).select("user_id")
    return rows.join(audience, "user_id").select("user_id")


def lowest_rated_audience_by_genre(
    movies: DataFrame,
    ratings: DataFrame,
    raters: DataFrame,
    gender: str = "F",
    age_lo: int = 20,
    age_hi: int = 35,
    zip_pattern: str = "1.*",
) -> DataFrame:
    """``lowest_rated_audience`` for every distinct genre text at once: ``genres, user_id``."""
    catalogue = movies.where(F.col("genres").isNotNull()).select("movie_id", "genres")
    avgs = movie_average_ratings(ratings).join(catalogue, "movie_id").select("movie_id", "genres", "avg_rating")
    worst = rows_at_min(avgs, "avg_rating", ["genres"]).select("movie_id", "genres")
    rows = ratings.where(F.col("rating").isNotNull()).select("movie_id", "user_id").join(worst, "movie_id")
    audience = raters_in_demographic(raters, gender, age_lo, age_hi, zip_pattern).select("user_id")
    return rows.join(audience, "user_id").select("genres", "user_id")


def genre_average_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, n_ratings, avg_rating`` over valid ratings; a movie counts in each of its genres."""
    per_movie = valid_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    return (
        per_movie.join(movie_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
    )


def demographic_genre_ratings(movies: DataFrame, ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """``gender, age, genre, n_ratings, avg_rating``; gender trimmed and upper-cased, nulls grouped.

    Only the few (gender, age, genre) groups are held in memory, not one for every movie and audience.
    """
    who = raters.select("user_id", F.upper(F.trim("gender")).alias("gender"), F.col("age").cast("int").alias("age"))
    genres = movies.select("movie_id", F.array_distinct(name_list("genres")).alias("genres"))
    rows = valid_ratings(ratings).select("user_id", "movie_id", "rating").join(who, "user_id").join(genres, "movie_id")
    return (
        rows.select("gender", "age", "rating", F.explode("genres").alias("genre"))
        .groupBy("gender", "age", "genre")
        .agg(F.count(F.lit(1)).alias("n_ratings"), (F.sum("rating") / F.count(F.lit(1))).alias("avg_rating"))
    )


def _valid_pairs(ratings: DataFrame) -> DataFrame:
    return (
        valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("rating").alias("s"),
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
        )
    )


def rating_matrix_counts(ratings: DataFrame) -> DataFrame:
    """One row: ``n_rows, n_valid, n_users, n_movies, n_pairs`` of the rating matrix.

    All rows of a rater lie in one partition of a bounded size, where pairs and raters are counted. Movies are
    counted apart, since their ids combine well before they are shuffled.
    """
    per_pair = ratings.repartition(parts_for(ratings), "user_id").groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_valid()).alias("valid")
    )
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("rows").alias("rows"), F.sum("valid").alias("valid"), F.count_if(F.col("valid") > 0).alias("pairs")
    )
    counts = per_user.agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.sum("valid").cast("bigint").alias("n_valid"),
        F.count_if((F.col("valid") > 0) & F.col("user_id").isNotNull()).cast("bigint").alias("n_users"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
    )
    rated = valid_ratings(ratings).select("movie_id").distinct().agg(F.count("movie_id").alias("n_movies"))
    both = counts.unionByName(rated, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in ("n_rows", "n_valid", "n_users", "n_movies", "n_pairs")])


def rater_activity(ratings: DataFrame) -> DataFrame:
    """Per rater over valid rows: counts, distinct movies, mean stars, first and last rating time.

    Two-level aggregation (per pair, then per rater) instead of a distinct-count expansion.
    """
    return (
        _valid_pairs(ratings)
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count(F.lit(1)).alias("n_movies"),
            (F.sum("s") / F.sum("n")).alias("avg_rating"),
            F.min("first_at").alias("first_rated_at"),
            F.max("last_at").alias("last_rated_at"),
        )
        .select(
            "user_id",
            F.col("n_ratings").cast("bigint"),
            F.col("n_movies").cast("bigint"),
            "avg_rating",
            F.col("first_rated_at").cast("bigint"),
            F.col("last_rated_at").cast("bigint"),
        )
    )


def utc_month(epoch_seconds) -> F.Column:
    """``yyyy-MM`` of an epoch-seconds value read as UTC, whatever the session time zone."""
    day = F.floor(F.col(epoch_seconds) / F.lit(86400)).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM")


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month of ``rated_at``: ratings, distinct raters and mean stars."""
    per = (
        valid_ratings(ratings)
        .where(F.col("rated_at").isNotNull())
        .groupBy(utc_month("rated_at").alias("month"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    return per.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("n_ratings"),
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    )


def rating_quality_report(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Validation counts over the raw ratings, one ``metric, n`` row per check.

    The ratings are dealt by rater into partitions of a bounded size: equal rows and the stars of a pair then lie
    together, and unknown raters are looked up once each. Unknown movies come from the number of rows per movie.
    """
    n = F.col("n")
    pairs = (
        ratings.repartition(parts_for(ratings), "user_id")
        .groupBy("user_id", "movie_id", "rating", "rated_at")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id", "movie_id")
        .agg(
            F.sum(n).alias("rows"),
            F.sum(n - 1).alias("repeated_rows"),
            F.sum(F.when(F.col("rating").isNull(), n)).alias("rating_null"),
            F.sum(F.when(~_valid(), n)).alias("rating_out_of_range"),
            F.sum(F.when(F.col("rated_at").isNull(), n)).alias("rated_at_null"),
            F.when(F.min("rating") != F.max("rating"), 1).alias("rerated_pairs"),
        )
    )
    counted = ["rows", "repeated_rows", "rating_null", "rating_out_of_range", "rated_at_null", "rerated_pairs"]
    by_user = pairs.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in counted])
    by_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rows"))
    by_user = by_user.join(raters.select("user_id").distinct().withColumn("known", F.lit(True)), "user_id", "left")
    by_movie = by_movie.join(movies.select("movie_id").distinct(), "movie_id", "left_anti")

    def total(c) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    unknown_user = total(F.when(F.col("known").isNull(), F.col("rows"))).alias("unknown_user")
    metrics = [*counted, "unknown_user", "unknown_movie"]
    both = by_user.agg(*[total(c).alias(c) for c in counted], unknown_user).unionByName(
        by_movie.agg(total("rows").alias("unknown_movie")), allowMissingColumns=True
    )
    totals = both.agg(*[F.max(c).alias(c) for c in metrics])
    return totals.select(F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("n")) for c in metrics])).alias("m")).select("m.*")


LATEST_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "n_events"]


def latest_key(rated_at: F.Column | str = "rated_at", rating: F.Column | str = "rating") -> F.Column:
    """One BIGINT ordering events by time, then stars: ``rated_at * 8 + rating``.

    A max over it is a hash aggregate (a max over a struct would need a sort-based one). Exact for
    stars 0 to 7 and any epoch-seconds value below 2^59 in size.
    """
    t = F.col(rated_at) if isinstance(rated_at, str) else rated_at
    r = F.col(rating) if isinstance(rating, str) else rating
    return t * F.lit(8) + r


def latest_events(ratings: DataFrame) -> DataFrame:
    """Collapse rating events into one current row per (user_id, movie_id).

    Valid rows only (stars 1 to 5, time known). The latest ``rated_at`` wins, then the higher
    rating; ``n_events`` counts the valid rows. A max over a packed (time, rating) key is a plain
    aggregate, so it combines map-side and its result does not depend on arrival order.
    """
    v = valid_ratings(ratings).where(F.col("rated_at").isNotNull())
    return _collapse(v.select("user_id", "movie_id", "rating", "rated_at", F.lit(1).cast("bigint").alias("n_events")))


def _collapse(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("user_id", "movie_id").agg(F.max(latest_key()).alias("best"), F.sum("n_events").alias("n_events"))
    return agg.select(
        "user_id",
        "movie_id",
        F.pmod(F.col("best"), F.lit(8)).cast("int").alias("rating"),
        F.shiftright("best", 3).alias("rated_at"),
        F.col("n_events").cast("bigint"),
    )


def upsert_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a collapsed batch into the current table by (user_id, movie_id) with the same rule.

    The rule is associative, so merging batches one by one gives the table computed from all
    events at once.
    """
    return _collapse(current.select(*LATEST_COLUMNS).unionByName(updates.select(*LATEST_COLUMNS)))


def approx_distinct_raters_per_movie(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie over valid rows, kept within [1, rows].

    A relative standard deviation of 2 percent keeps about 95 percent of estimates within 4
    percent, with a 3 KB sketch per movie and task (1 percent would need 12 KB). Each movie's rows are dealt to
    four places at most, so that a task holds the sketches of few movies.
    """
    rows = valid_ratings(ratings).select("movie_id", "user_id")
    rows = rows.repartition(parts_for(ratings), "movie_id", F.pmod(F.xxhash64("user_id"), F.lit(4)))
    agg = rows.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("a"), F.count(F.lit(1)).alias("n")
    )
    return agg.select("movie_id", F.least(F.greatest(F.col("a"), F.lit(1)), F.col("n")).cast("bigint").alias("approx_raters"))


def top_movies(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The k most-rated movies (all rows count): ``rank, movie_id, approx_count``.

    Counting per movie is a map-side-combined aggregate whose shuffle is one row per movie and
    task, so the exact count costs no more than a sketch; the top k are then ranked inside one
    bounded array (k elements) instead of a global window.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
    top = counts.orderBy(F.desc("c"), F.asc("movie_id")).limit(k)
    ranked = top.agg(F.sort_array(F.collect_list(F.struct((-F.col("c")).alias("neg"), "movie_id", "c"))).alias("t"))
    return ranked.select(F.posexplode("t").alias("pos", "e")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.movie_id").alias("movie_id"), F.col("e.c").cast("bigint").alias("approx_count")
    )


def genre_rating_quantiles(movies: DataFrame, ratings: DataFrame, quantiles: tuple[float, float] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of stars per genre: ``genre, median, p90``.

    Stars take five values, so the ratings shrink to a histogram per (movie, star) before the join
    to genres, and the quantiles are read off the per-genre cumulative counts. The result is
    exact, which is within any rank tolerance.
    """
    hist = valid_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    gh = hist.join(movie_genres(movies), "movie_id").groupBy("genre", "rating").agg(F.sum("c").alias("c"))
    w = Window.partitionBy("genre").orderBy("rating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = gh.withColumn("cum", F.sum("c").over(w)).withColumn("total", F.sum("c").over(Window.partitionBy("genre")))
    q1, q2 = quantiles
    return cum.groupBy("genre").agg(
        F.min(F.when(F.col("cum") >= F.col("total") * q1, F.col("rating"))).cast("int").alias("median"),
        F.min(F.when(F.col("cum") >= F.col("total") * q2, F.col("rating"))).cast("int").alias("p90"),
    )


MOVIE_FIELDS = ("movie_id", "title", "genres")
RATING_FIELDS = ("user_id", "movie_id", "rating", "rated_at")


def movie_rating_groups(movies: DataFrame, ratings: DataFrame, n: int = 5) -> DataFrame:
    """The n lowest movie keys of either table, each with its sorted bag of catalogue rows and of
    rating rows (empty arrays when a side has none).

    The n keys are picked first and broadcast (at most n rows), so only their rows are grouped.
    A bag holds all rows of its key, so this is meant for inspection-sized n.
    """
    keys = (
        movies.select("movie_id").unionByName(ratings.select("movie_id")).distinct().orderBy("movie_id").limit(n)
    )
    # Both sides are cut by the same n keys: compute them once.
    shared_dir(movies.sparkSession)
    kb = F.broadcast(keys.checkpoint())
    return cogroup(
        movies.join(kb, "movie_id", "left_semi").select(*MOVIE_FIELDS),
        ratings.join(kb, "movie_id", "left_semi").select(*RATING_FIELDS),
        "movie_id",
        "movies",
        "ratings",
    )


def rating_group_lines(groups: DataFrame) -> DataFrame:
    """Tuple-syntax text of ``movie_rating_groups`` rows: ``(key,{movies},{ratings})``."""
    return tuple_lines(groups.select("movie_id", "movies", "ratings"))


def movie_rating_cogroup(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Full cogroup of catalogue and ratings by movie, summarised: ``movie_id, title,
    n_movie_rows, n_rating_rows``; keys on one side only get a zero count for the other.

    Both sides are aggregated per key before the full outer join, so the hot movie costs one row.
    """
    m = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_movie_rows"), F.max("title").alias("title"))
    r = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rating_rows"))
    return m.join(r, "movie_id", "full").select(
        "movie_id",
        "title",
        F.coalesce("n_movie_rows", F.lit(0)).cast("bigint").alias("n_movie_rows"),
        F.coalesce("n_rating_rows", F.lit(0)).cast("bigint").alias("n_rating_rows"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """How many valid ratings of each star value every movie has: ``movie_id, rating, n``."""
    return valid_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def rater_genre_affinity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each rater's taste by genre over valid ratings: ``user_id, genre, n_ratings, avg_rating``.

    A movie counts in each of its genres. The rows of a rater are brought together once, in partitions of a bounded size.
    """
    genres = movies.select("movie_id", F.array_distinct(name_list("genres")).alias("genres"))
    rows = valid_ratings(ratings).select("user_id", "movie_id", "rating").join(genres, "movie_id").select("user_id", "rating", "genres")
    return (
        rows.repartition(parts_for(ratings), "user_id")
        .select("user_id", "rating", F.explode("genres").alias("genre"))
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("n_ratings"), (F.sum("rating") / F.count(F.lit(1))).alias("avg_rating"))
    )
