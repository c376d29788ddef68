"""Physical plans: filters and columns reach the scan, no cross products, no Python outside ALS."""

import re

import pytest

from tessera.plans import graph, ml, ratings


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    graph.recommend_friends_all_job,
    graph.co_listed_pairs_job,
    graph.mutual_friend_counts_job,
    graph.top_avg_friend_age_job,
    graph.dangling_friend_references_job,
    graph.approx_degree_quantiles_job,
    graph.recommend_friends_report_job,
    graph.average_friend_age_job,
    ratings.first_movies_per_genre_job,
    ratings.latest_ratings_job,
    ratings.rater_genre_affinity_job,
    ml.cluster_report_job,
    ratings.lowest_rated_audience_job,
    ratings.lowest_rated_audience_by_genre_job,
    ratings.movie_rating_groups_job,
    ratings.demographic_genre_ratings_job,
    ratings.rating_matrix_counts_job,
    ratings.rating_quality_report_job,
    ratings.approx_top_movies_job,
    ratings.approx_rating_median_by_genre_job,
    ml.nearest_centre_job,
    ml.score_rating_pairs_job,
    ml.rating_residuals_job,
    ml.als_constant_start_iteration_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cross_products_or_python(spark, sf001, job):
    plan = final_plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert bad not in plan, bad
    # A window without partition keys would pull every row into one task.
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan)


def test_only_the_ridge_solve_runs_python(spark, sf001):
    plan = final_plan(ml.als_user_half_step_job(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = final_plan(ratings.raters_in_demographic_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(gender)" in plan
    assert "EqualTo(gender,F)" in plan and "GreaterThan(age,20)" in plan
    plan = final_plan(ratings.movie_average_ratings_job(spark, sf001))
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in plan
    plan = final_plan(graph.co_listed_pairs_job(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,friends:string>" in plan


def test_top_k_is_a_partial_sort(spark, sf001):
    plan = final_plan(ratings.approx_top_movies_job(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    plan = final_plan(ratings.first_movies_per_genre_job(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_mutual_friend_counts_never_broadcast_edges(spark, sf001):
    assert "BroadcastExchange" not in final_plan(graph.mutual_friend_counts_job(spark, sf001))
