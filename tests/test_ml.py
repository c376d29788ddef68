"""ML jobs: split, classifiers, clustering and ALS, against SQL, NumPy and model invariants."""

import os

import numpy as np
from tessera.operators import  cluster as k
from tessera.plans import ml, ml_sql
from tessera.sources.tables import load
from tests.compare import assert_same_rows


def test_bayes_matches_sql_and_reloads(spark, sf01, tmp_path):
    preds = ml.bayes_predictions_job(spark, sf01)
    assert_same_rows(preds, ml_sql.BAYES_PREDICTIONS_SQL, sf01)
    assert {r.predicted for r in preds.collect()} <= {1, 2, 3, 5, 6, 7}
    reloaded = ml.bayes_model_roundtrip_job(spark, sf01, out_dir=str(tmp_path / "nb"))
    assert sorted(map(tuple, reloaded.collect())) == sorted(map(tuple, preds.collect()))
    assert_same_rows(ml.bayes_evaluation_job(spark, sf01, out_dir=str(tmp_path / "eval")), ml_sql.BAYES_EVALUATION_SQL, sf01)


def test_kmeans_assigns_nearest_centre(spark, sf01, tmp_path):
    out = ml.kmeans_clusters_job(spark, sf01, out_dir=str(tmp_path / "km")).collect()
    saved = {r.cluster: r.centre for r in spark.read.parquet(str(tmp_path / "km" / "centres")).collect()}
    assert all(saved[r.cluster] == r.centre for r in out)
    vectors = {r.movie_id: np.array(r.features) for r in k.usable_vectors(load(spark, sf01, "movie_vectors")).collect()}
    centres = {r.cluster: np.array(r.centre) for r in out}
    assert len(centres) <= 10 and set(vectors) == {r.movie_id for r in out}
    for r in out:
        d = {i: float(((vectors[r.movie_id] - cc) ** 2).sum()) for i, cc in centres.items()}
        assert d[r.cluster] <= min(d.values()) * (1 + 1e-9) + 1e-12


def test_nearest_centre_matches_sql(spark, sf01):
    assert_same_rows(ml.nearest_centre_job(spark, sf01), ml_sql.NEAREST_CENTRE_SQL, sf01, places=7)


def test_half_step_matches_numpy(spark, sf01):
    v = ml._valid(spark, sf01)
    got = {r.user_id: np.array(r.factors) for r in ml.als_user_half_step_job(spark, sf01).collect()}
    rows = v.select("user_id", "movie_id", "rating").collect()
    per = {}
    for r in rows:
        y = np.array([0.1 + ((r.movie_id * 31 + j * 17) % 97) / 97 for j in range(5)])
        g, b = per.setdefault(r.user_id, (np.zeros((5, 5)), np.zeros(5)))
        g += np.outer(y, y)
        b += r.rating * y
    assert set(per) == set(got)
    for u, (g, b) in list(per.items())[:500]:
        assert np.allclose(np.linalg.solve(g + np.eye(5), b), got[u], rtol=1e-9, atol=1e-12)


def test_constant_start_iteration_matches_sql(spark, sf01):
    df = ml.als_constant_start_iteration_job(spark, sf01)
    assert_same_rows(df, ml_sql.ALS_CONSTANT_START_ITERATION_SQL, sf01, places=7)


def test_scores_and_residuals_match_sql(spark, sf01):
    assert_same_rows(ml.score_rating_pairs_job(spark, sf01), ml_sql.SCORE_RATING_PAIRS_SQL, sf01, places=7)
    assert_same_rows(ml.rating_residuals_job(spark, sf01), ml_sql.RATING_RESIDUALS_SQL, sf01, places=7)


def test_cluster_report_lines(spark, sf01, tmp_path):
    out = str(tmp_path / "rep")
    lines = ml.cluster_report_lines_job(spark, sf01, out_dir=out).collect()
    heads = [r for r in lines if r.rank == 0]
    members = [r for r in lines if r.rank > 0]
    assert 1 <= len(heads) <= 10 and all(r.line == f"Cluster{r.cluster}" for r in heads)
    assert all(r.line.startswith("\t") and 1 <= r.rank <= 5 for r in members)
    text = [r.value for r in spark.read.text(f"{out}/report").collect()]
    assert text[0].startswith("Cluster") and len(text) == len(lines)


def test_item_half_step_matches_numpy(spark, sf01):
    got = {r.movie_id: np.array(r.factors) for r in ml.als_item_half_step_job(spark, sf01).collect()}
    per = {}
    for r in ml._valid(spark, sf01).collect():
        x = np.array([0.1 + ((r.user_id * 37 + j * 13) % 89) / 89 for j in range(5)])
        g, b = per.setdefault(r.movie_id, (np.zeros((5, 5)), np.zeros(5)))
        g += np.outer(x, x)
        b += r.rating * x
    assert set(per) == set(got)
    for m, (g, b) in per.items():
        assert np.allclose(np.linalg.solve(g + np.eye(5), b), got[m], rtol=1e-9, atol=1e-12)


def test_cluster_report_lists_lowest_ids_per_cluster(spark, sf01):
    report = ml.cluster_report_job(spark, sf01).collect()
    titles = {r.movie_id: r.title for r in load(spark, sf01, "movies").collect()}
    by_cluster = {}
    for r in report:
        by_cluster.setdefault(r.cluster, []).append(r)
        assert r.title == titles.get(r.movie_id)
    for rows in by_cluster.values():
        rows.sort(key=lambda r: r.rank)
        assert 1 <= len(rows) <= 5
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert [r.movie_id for r in rows] == sorted(r.movie_id for r in rows)


def test_als_factors_job_shape(spark, sf001, tmp_path):
    out = ml.als_factors_job(spark, sf001, iterations=2, state_dir=str(tmp_path / "als")).collect()
    users = {r.id for r in out if r.kind == "user"}
    movies = {r.id for r in out if r.kind == "movie"}
    valid = ml._valid(spark, sf001)
    assert users == {r.user_id for r in valid.select("user_id").distinct().collect()}
    assert movies == {r.movie_id for r in valid.select("movie_id").distinct().collect()}
    assert all(len(r.factors) == 5 and len(set(r.factors)) > 1 for r in out if r.kind == "movie")


def numpy_model(rows, reg, iterations):
    """Factors of (user, movie, stars) rows by alternating ridge solves from the start that follows from the movie's id."""
    movies = {m: np.array([0.1 + ((m * 31 + j * 17) % 97) / 97 for j in range(5)]) for _, m, _ in rows}

    def solved(key, fixed_key, fixed):
        sums = {}
        for row in rows:
            y = fixed[row[fixed_key]]
            g, b = sums.setdefault(row[key], (np.eye(5) * reg, np.zeros(5)))
            g += np.outer(y, y)
            b += row[2] * y
        return {k: np.linalg.solve(g, b) for k, (g, b) in sums.items()}

    for _ in range(iterations):
        users = solved(0, 1, movies)
        movies = solved(1, 0, users)
    return users, movies


def test_requested_predictions_match_numpy(spark, sf001, tmp_path):
    users, movies = numpy_model([tuple(r) for r in ml._valid(spark, sf001).collect()], 1.0, 2)
    got = ml.predict_ratings_for_requests_job(spark, sf001, iterations=2, state_dir=str(tmp_path / "als")).collect()
    asked = {r.request_id: (r.user_id, r.movie_id) for r in load(spark, sf001, "rating_requests").collect()}
    assert {r.request_id: (r.user_id, r.movie_id) for r in got} == asked and len(got) == len(asked)
    for r in got:
        if r.user_id in users and r.movie_id in movies:
            assert np.isclose(r.prediction, users[r.user_id] @ movies[r.movie_id], rtol=1e-7)
        else:
            assert r.prediction is None


def test_tuning_picks_the_lowest_held_out_error(spark, sf001, tmp_path):
    got = {r.reg: r for r in ml.tune_rating_model_job(spark, sf001, regs=(0.1, 10.0), iterations=1, state_dir=str(tmp_path / "t")).collect()}
    rows = [tuple(r) for r in ml._valid(spark, sf001).collect()]
    train = [r for r in rows if (r[0] * 7919 + r[1] * 104729 + 11) % 10007 % 100 < 60]
    test = [r for r in rows if (r[0] * 7919 + r[1] * 104729 + 11) % 10007 % 100 >= 60]
    want = {}
    for reg in (0.1, 10.0):
        users, movies = numpy_model(train, reg, 1)
        errors = [(s - users[u] @ movies[m]) ** 2 for u, m, s in test if u in users and m in movies]
        want[reg] = np.sqrt(np.mean(errors))
        assert got[reg].n_test == len(errors) and np.isclose(got[reg].rmse, want[reg], rtol=1e-7)
    assert [reg for reg, r in got.items() if r.best] == [min(want, key=want.get)]
