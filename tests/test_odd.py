"""Jobs on the small tables with nulls, repeated rows and repeated keys, against reference SQL."""

import pytest

from tessera.plans import graph, graph_sql, ml, ml_sql, ratings, ratings_sql
from tests.compare import assert_same_rows

PAIRS = [
    (graph.friend_edges_job, graph_sql.FRIEND_EDGES_SQL),
    (graph.recommend_friends_job, graph_sql.RECOMMEND_FRIENDS_SQL),
    (graph.recommend_friends_report_job, graph_sql.RECOMMEND_FRIENDS_REPORT_SQL),
    (graph.recommend_friends_all_job, graph_sql.RECOMMEND_FRIENDS_ALL_SQL),
    (graph.mutual_friends_job, graph_sql.MUTUAL_FRIENDS_SQL),
    (graph.mutual_friend_details_job, graph_sql.MUTUAL_FRIEND_DETAILS_SQL),
    (graph.top_avg_friend_age_job, graph_sql.TOP_AVG_FRIEND_AGE_SQL),
    (graph.top_avg_friend_age_report_job, graph_sql.TOP_AVG_FRIEND_AGE_REPORT_SQL),
    (graph.average_friend_age_job, graph_sql.AVERAGE_FRIEND_AGE_SQL),
    (graph.profile_ages_job, graph_sql.PROFILE_AGES_SQL),
    (graph.mutual_friend_counts_job, graph_sql.MUTUAL_FRIEND_COUNTS_SQL),
    (graph.dangling_friend_references_job, graph_sql.DANGLING_FRIEND_REFERENCES_SQL),
    (graph.profile_duplicates_job, graph_sql.PROFILE_DUPLICATES_SQL),
    (graph.invalid_birth_dates_job, graph_sql.INVALID_BIRTH_DATES_SQL),
    (ratings.lowest_rated_audience_job, ratings_sql.LOWEST_RATED_AUDIENCE_SQL),
    (ratings.lowest_rated_audience_by_genre_job, ratings_sql.LOWEST_RATED_AUDIENCE_BY_GENRE_SQL),
    (ratings.movie_rating_groups_job, ratings_sql.MOVIE_RATING_GROUPS_SQL),
    (ratings.export_rating_groups_job, ratings_sql.EXPORT_RATING_GROUPS_SQL),
    (ratings.movie_rating_cogroup_job, ratings_sql.MOVIE_RATING_COGROUP_SQL),
    (ratings.enumerate_genres_job, ratings_sql.ENUMERATE_GENRES_SQL),
    (ratings.first_movies_per_genre_job, ratings_sql.FIRST_MOVIES_PER_GENRE_SQL),
    (ratings.demographic_genre_ratings_job, ratings_sql.DEMOGRAPHIC_GENRE_RATINGS_SQL),
    (ratings.rater_activity_job, ratings_sql.RATER_ACTIVITY_SQL),
    (ratings.monthly_rating_counts_job, ratings_sql.MONTHLY_RATING_COUNTS_SQL),
    (ratings.rating_quality_report_job, ratings_sql.RATING_QUALITY_REPORT_SQL),
    (ratings.latest_ratings_job, ratings_sql.LATEST_RATINGS_SQL),
    (ratings.approx_rating_median_by_genre_job, ratings_sql.APPROX_RATING_MEDIAN_BY_GENRE_SQL),
    (ratings.rating_histogram_by_movie_job, ratings_sql.RATING_HISTOGRAM_BY_MOVIE_SQL),
    (ratings.rater_genre_affinity_job, ratings_sql.RATER_GENRE_AFFINITY_SQL),
    (ml.bayes_predictions_job, ml_sql.BAYES_PREDICTIONS_SQL),
    (ml.nearest_centre_job, ml_sql.NEAREST_CENTRE_SQL),
    (ml.als_constant_start_iteration_job, ml_sql.ALS_CONSTANT_START_ITERATION_SQL),
    (ml.score_rating_pairs_job, ml_sql.SCORE_RATING_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd, places=7)
