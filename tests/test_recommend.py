"""Recommendations and similar movies against plain NumPy and SQL over all pairs."""

import numpy as np
import pytest
from tessera.plans import ml, ml_sql
from tessera.sources.tables import load
from tests.compare import assert_same_rows


def ranked(users, movies, seen, n):
    out = []
    for u, x in users.items():
        scores = sorted((-float(x @ y), m) for m, y in movies.items() if m not in seen.get(u, ()))
        out += [(u, k + 1, m, -s) for k, (s, m) in enumerate(scores[:n])]
    return out


def test_recommended_movies_are_the_best_unseen_ones(spark, sf001, tmp_path):
    got = ml.recommend_movies_job(spark, sf001, iterations=3, state_dir=str(tmp_path)).collect()
    users, movies = ml.als.fit_als(spark, ml._valid(spark, sf001), str(tmp_path), iterations=3, init="modular")
    listed, seen = {r.movie_id for r in load(spark, sf001, "movies").collect()}, {}
    for r in load(spark, sf001, "movie_ratings").collect():
        seen.setdefault(r.user_id, set()).add(r.movie_id)
    want = ranked({r.user_id: np.array(r.factors) for r in users.collect()}, {r.movie_id: np.array(r.factors) for r in movies.collect() if r.movie_id in listed}, seen, 10)
    got, want = sorted(map(tuple, got)), sorted(want)
    assert [r[:2] for r in got] == [r[:2] for r in want] and all(m not in seen[u] and m in listed for u, _, m, _ in got)
    assert np.allclose([r[3] for r in got], [r[3] for r in want], rtol=1e-9)


def test_evaluation_counts_hits(spark, sf001, tmp_path):
    rows = {r.method: r for r in ml.recommendation_evaluation_job(spark, sf001, iterations=2, state_dir=str(tmp_path)).collect()}
    train, test, popular = {}, {}, {}
    for r in load(spark, sf001, "movie_ratings").collect():
        if r.rating in (1, 2, 3, 4, 5) and r.rated_at is not None:
            if r.rated_at < 1546300800:
                train.setdefault(r.user_id, set()).add(r.movie_id)
                popular[r.movie_id] = popular.get(r.movie_id, 0) + 1
            elif r.rating >= 4:
                test.setdefault(r.user_id, set()).add(r.movie_id)
    order = sorted(popular, key=lambda m: (-popular[m], m))
    liked = {u: {m for m in ms if m in popular} - train[u] for u, ms in test.items() if u in train}
    liked = {u: ms for u, ms in liked.items() if ms}
    hits = sum(len(ms & set([m for m in order if m not in train[u]][:10])) for u, ms in liked.items())
    assert set(rows) == {"model", "popular"} and rows["popular"].n_hits == hits
    assert all(r.n_users == len(liked) and r.recall == r.n_hits / sum(map(len, liked.values())) for r in rows.values())


def test_similar_movies_match_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        assert_same_rows(ml.similar_movies_job(spark, data_dir), ml_sql.SIMILAR_MOVIES_SQL, data_dir)
