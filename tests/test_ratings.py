"""Rating operators on hand-made rows (ties, unmatched keys, colons and percent signs in titles)."""

from pyspark.sql import functions as F

from tessera.operators import ratings as r

# A made-up catalogue, ratings and raters: ties, a colon and a comma in a title, a percent sign,
# empty genres, and a rating of a movie that is not in the catalogue.
MOVIES = [
    (1, "Alpha (1990)", "Action|War"),
    (2, "Beta: Part II, The (1991)", "Action|War"),
    (3, "Gamma (1992)", "Action|Drama|War"),
    (4, "100% Delta (1993)", "Comedy"),
    (5, "Epsilon (1994)", ""),
    (6, "Zeta (1995)", "Action|War"),
]
RATINGS = [(1, 1, 1), (2, 1, 3), (1, 2, 2), (3, 2, 2), (4, 2, 2), (1, 3, 1), (2, 6, 5), (1, 9, 4)]
RATERS = [(1, "F", 24, 0, "10001"), (2, "F", 31, 0, "01234"), (3, "M", 31, 0, "12345"), (4, "F", 35, 0, "19999")]


def tables(spark):
    movies = spark.createDataFrame(MOVIES, "movie_id bigint, title string, genres string")
    ratings = spark.createDataFrame(
        [(u, m, s, 1_500_000_000 + i * 3600) for i, (u, m, s) in enumerate(RATINGS)],
        "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    )
    raters = spark.createDataFrame(RATERS, "user_id bigint, gender string, age int, occupation int, zip string")
    return movies, ratings, raters


def test_lowest_rated_audience_keeps_ties_and_repeats(spark):
    movies, ratings, raters = tables(spark)
    got = sorted(x.user_id for x in r.lowest_rated_audience(movies, ratings, raters).collect())
    assert got == [1, 1]
    worst = sorted(x.movie_id for x in r.genre_lowest_rated_movies(movies, ratings).collect())
    assert worst == [1, 2]


def test_lowest_rated_audience_by_genre(spark):
    movies, ratings, raters = tables(spark)
    got = sorted(tuple(x) for x in r.lowest_rated_audience_by_genre(movies, ratings, raters).collect())
    assert got == [("Action|Drama|War", 1), ("Action|War", 1), ("Action|War", 1)]


def test_movie_rating_groups_with_unmatched_keys(spark):
    movies, ratings, _ = tables(spark)
    rows = {x.movie_id: x for x in r.movie_rating_groups(movies, ratings, n=7).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 9]
    assert rows[4].ratings == [] and rows[5].ratings == []
    assert rows[9].movies == [] and [t.user_id for t in rows[9].ratings] == [1]
    assert [t.user_id for t in rows[2].ratings] == [1, 3, 4]
    lines = {x.line for x in r.rating_group_lines(r.movie_rating_groups(movies, ratings, n=7)).collect()}
    assert "(5,{(5,Epsilon (1994),)},{})" in lines
    assert "(9,{},{(1,9,4,1500025200)})" in lines


def test_cogroup_summary(spark):
    movies, ratings, _ = tables(spark)
    got = {x.movie_id: (x.title, x.n_movie_rows, x.n_rating_rows) for x in r.movie_rating_cogroup(movies, ratings).collect()}
    assert got[9] == (None, 0, 1)
    assert got[5] == ("Epsilon (1994)", 1, 0)
    assert got[2] == ("Beta: Part II, The (1991)", 1, 3)


def test_genre_listing_drops_empty_genres(spark):
    movies, _, _ = tables(spark)
    got = {x.movie_id: x.genre_text for x in r.genre_listing(movies, suffix="-x").collect()}
    assert 5 not in got
    assert got[2] == "1) Action & 2) War -x"
    assert got[3] == "1) Action, 2) Drama & 3) War -x"


def test_genre_pairs_and_first_movies(spark):
    movies = spark.createDataFrame(
        [(1, "a", " Action | war|"), (2, "b", "Action|Action"), (3, "c", None), (4, "d", "")],
        "movie_id bigint, title string, genres string",
    )
    pairs = sorted(tuple(x) for x in r.movie_genre_pairs(movies).collect())
    assert pairs == [(1, 1, "Action"), (1, 2, "war"), (2, 1, "Action"), (2, 2, "Action")]
    firsts = sorted(tuple(x) for x in r.first_movies_per_genre(movies, n=1).collect())
    assert firsts == [("Action", 1, 1, "a"), ("war", 1, 1, "a")]


def test_latest_events_and_batched_upsert(spark):
    rows = [(1, 1, 3, 100), (1, 1, 5, 200), (1, 1, 4, 200), (1, 1, 2, 50), (1, 1, 6, 300), (1, 1, None, 400), (2, 1, 4, None)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, rated_at bigint")
    whole = sorted(tuple(x) for x in r.latest_events(df).collect())
    assert whole == [(1, 1, 5, 200, 4)]
    merged = r.upsert_latest(r.latest_events(df.where("rated_at < 150")), r.latest_events(df.where("rated_at >= 150 or rated_at is null")))
    assert sorted(tuple(x) for x in merged.collect()) == whole


def test_quality_report_counts(spark):
    rows = [(1, 1, 3, 10), (1, 1, 3, 10), (1, 1, 4, 20), (2, 2, None, 5), (3, 7, 0, None), (9, 1, 6, 1)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, rated_at bigint")
    raters = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    movies = spark.createDataFrame([(1,), (2,)], "movie_id bigint")
    got = dict(x for x in r.rating_quality_report(ratings, raters, movies).collect())
    assert got == {
        "rows": 6,
        "repeated_rows": 1,
        "rating_null": 1,
        "rating_out_of_range": 2,
        "rated_at_null": 1,
        "unknown_user": 1,
        "unknown_movie": 1,
        "rerated_pairs": 1,
    }


def test_monthly_counts_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(1, 1, 4, 1451606399), (1, 2, 2, 1451606400)], "user_id bigint, movie_id bigint, rating int, rated_at bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = sorted(tuple(x) for x in r.monthly_rating_counts(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [("2015-12", 1, 1, 4.0), ("2016-01", 1, 1, 2.0)]


def test_quantiles_and_top_movies(spark):
    movies = spark.createDataFrame([(1, "a", "X"), (2, "b", "X|Y")], "movie_id bigint, title string, genres string")
    stars = [1, 2, 2, 3, 5, 5, 5, 5, 4, 4]
    ratings = spark.createDataFrame([(i, 1 + i % 2, s, 0) for i, s in enumerate(stars)], "user_id bigint, movie_id bigint, rating int, rated_at bigint")
    q = {x.genre: (x.median, x.p90) for x in r.genre_rating_quantiles(movies, ratings).collect()}
    assert q["X"] == (4, 5)
    top = [tuple(x) for x in r.top_movies(ratings, k=2).orderBy("rank").collect()]
    assert top == [(1, 1, 5), (2, 2, 5)]
    approx = {x.movie_id: x.approx_raters for x in r.approx_distinct_raters_per_movie(ratings).collect()}
    assert approx == {1: 5, 2: 5}
    assert r.demographic_genre_ratings(movies, ratings, ratings.select("user_id", F.lit(" m").alias("gender"), F.lit(None).cast("int").alias("age"))).select("gender").distinct().collect()[0].gender == "M"


def test_zip_pattern_must_match_the_whole_text(spark):
    df = spark.createDataFrame(
        [(1, "F", 24, "12345"), (2, "F", 24, "1234\n"), (3, "F", 24, "01234"), (4, "F", 24, " 1234"), (5, "F", 20, "1")],
        "user_id bigint, gender string, age int, zip string",
    )
    assert [row.user_id for row in r.raters_in_demographic(df).collect()] == [1]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matrix_counts_deal_raters_into_bounded_partitions(spark, monkeypatch):
    _, ratings, _ = tables(spark)
    monkeypatch.setattr(r, "parts_for", lambda table: 7)
    counts = r.rating_matrix_counts(ratings)
    assert "7), REPARTITION_BY_NUM" in _plan(counts)
    assert tuple(counts.first()) == (8, 8, 4, 5, 8)


def test_distinct_raters_are_estimated_in_bounded_partitions(spark, monkeypatch):
    _, ratings, _ = tables(spark)
    monkeypatch.setattr(r, "parts_for", lambda table: 7)
    raters = r.approx_distinct_raters_per_movie(ratings)
    assert "7), REPARTITION_BY_NUM" in _plan(raters)
    assert {tuple(row) for row in raters.collect()} == {(1, 2), (2, 3), (3, 1), (6, 1), (9, 1)}


def test_genre_affinity_deals_raters_into_bounded_partitions(spark, monkeypatch):
    movies, ratings, _ = tables(spark)
    monkeypatch.setattr(r, "parts_for", lambda table: 7)
    taste = r.rater_genre_affinity(movies, ratings)
    assert "7), REPARTITION_BY_NUM" in _plan(taste)
    assert {tuple(row) for row in taste.where("user_id = 1").collect()} == {(1, "Action", 3, 4 / 3), (1, "War", 3, 4 / 3), (1, "Drama", 1, 1.0)}


def test_quality_report_deals_raters_into_bounded_partitions(spark, monkeypatch):
    movies, ratings, raters = tables(spark)
    monkeypatch.setattr(r, "parts_for", lambda table: 7)
    report = r.rating_quality_report(ratings.union(ratings.limit(1)), raters.where("user_id != 4"), movies)
    assert "7), REPARTITION_BY_NUM" in _plan(report)
    found = {row.metric: row.n for row in report.collect() if row.n}
    assert found == {"rows": 9, "repeated_rows": 1, "unknown_user": 1, "unknown_movie": 1}


def test_demographic_ratings_hold_no_group_per_movie(spark):
    movies, ratings, raters = tables(spark)
    found = r.demographic_genre_ratings(movies, ratings, raters)
    assert "Aggregate(keys=[movie_id" not in _plan(found)
    assert {tuple(row) for row in found.where("gender = 'M'").collect()} == {("M", 31, "Action", 1, 2.0), ("M", 31, "War", 1, 2.0)}
