"""Approximate reports stay within their stated tolerances on the sf0.01 tables."""

from tessera.plans import graph, ratings, ratings_sql
from tests.compare import assert_same_rows, duck


def test_degree_quantiles_within_rank_tolerance(spark, sf01):
    got = {r.quantile: r.degree for r in graph.approx_degree_quantiles_job(spark, sf01).collect()}
    degrees = sorted(r.degree for r in graph.friend_degree_distribution_job(spark, sf01).collect() for _ in range(r.n_members))
    n = len(degrees)
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, d in got.items():
        ranks = [i + 1 for i, v in enumerate(degrees) if v == d]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_distinct_raters_within_five_percent(spark, sf01):
    got = {r.movie_id: r.approx_raters for r in ratings.approx_distinct_raters_per_movie_job(spark, sf01).collect()}
    con = duck(sf01)
    truth = dict(con.execute(
        "SELECT movie_id, count(DISTINCT user_id) FROM movie_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1"
    ).fetchall())
    rows = dict(con.execute("SELECT movie_id, count(*) FROM movie_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1").fetchall())
    assert set(got) == set(truth)
    close = sum(abs(got[m] - truth[m]) <= 0.05 * truth[m] for m in truth)
    assert close >= 0.95 * len(truth)
    assert all(1 <= got[m] <= rows[m] for m in got)


def test_top_movies_and_quantiles(spark, sf01):
    assert_same_rows(ratings.approx_top_movies_job(spark, sf01), ratings_sql.APPROX_TOP_MOVIES_SQL, sf01)
    assert_same_rows(ratings.approx_rating_median_by_genre_job(spark, sf01), ratings_sql.APPROX_RATING_MEDIAN_BY_GENRE_SQL, sf01)
