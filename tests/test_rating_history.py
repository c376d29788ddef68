"""Ratings over time against plain windows and exact counts."""

from tessera.operators.rating_history import months_between, ratings_against_average
from tessera.plans import ratings, ratings_sql
from tests.compare import assert_same_rows, duck


def test_average_before_each_rating(spark, sf001, odd):
    for data_dir in (sf001, odd):
        assert_same_rows(ratings.ratings_against_average_job(spark, data_dir), ratings_sql.RATINGS_AGAINST_AVERAGE_SQL, data_dir)


def test_spans_and_equal_times(spark):
    rows = [(1, 7, 5, -3), (2, 7, 1, 0), (2, 7, 1, 0), (3, 7, 3, 9), (4, 7, 2, 10), (5, 7, 0, 4), (6, 7, 4, None)]
    got = ratings_against_average(spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, rated_at bigint"), span=10)
    want = [(1, 0, None), (2, 1, 5.0), (2, 1, 5.0), (3, 3, 7 / 3), (4, 4, 2.5)]
    assert sorted((r.user_id, r.n_before, r.avg_before) for r in got.collect()) == want


def test_audiences_are_close_to_exact_counts(spark, sf01, tmp_path):
    got = {(r.first_month, r.last_month, r.movie_id): r.approx_raters for r in ratings.movie_audience_by_period_job(spark, sf01, summary_dir=str(tmp_path / "m")).collect()}
    want = {}
    for first, last in ratings.PERIODS:
        sql = f"""SELECT movie_id, count(DISTINCT user_id) FROM movie_ratings WHERE rating BETWEEN 1 AND 5 AND
            strftime(make_timestamp(rated_at * 1000000), '%Y-%m') BETWEEN '{first}' AND '{last}' GROUP BY 1"""
        want |= {(first, last, movie): n for movie, n in duck(sf01).execute(sql).fetchall()}
    assert got.keys() == want.keys() and all(got[k] >= 1 and abs(got[k] - n) <= max(2, 0.1 * n) for k, n in want.items())


def test_months():
    assert months_between("2017-11", "2018-02") == ["2017-11", "2017-12", "2018-01", "2018-02"]
