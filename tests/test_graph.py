"""Friend-graph operators: hand cases, a directed case, and brute-force properties."""

import itertools
import random

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.operators import profiles as p
from tessera.plans import graph as jobs

# Hand-made members: friend lists and birth dates.
HAND = [
    (1, "2,3,4", "1/15/1990"),
    (2, "1,3,5", "12/1/1980"),
    (3, "1,2,5", "3/31/1970"),
    (4, "1,6", "6/5/1960"),
    (5, "2,3", "7/4/2000"),
    (6, "4", "2/28/1930"),
    (7, "", "1/1/1985"),
    (8, "9", "5/5/1995"),
    (9, "8", "9/9/1996"),
]


def hand_sets(spark):
    lists = spark.createDataFrame([(u, f) for u, f, _ in HAND], "user_id bigint, friends string")
    return g.friend_sets(lists)


def hand_profiles(spark):
    rows = [(u, f"name{u}", f"{u} Elm Road", "Easton", "Ohio", d) for u, _, d in HAND]
    return spark.createDataFrame(rows, "user_id bigint, first_name string, street string, city string, state string, dob string")


def test_recommend_hand_case(spark):
    got = sorted(tuple(r) for r in g.recommend_friends(hand_sets(spark), [1, 4, 7, 8]).collect())
    assert got == [(1, 5, 2), (1, 6, 1), (4, 2, 1), (4, 3, 1)]


def test_report_lines(spark):
    got = sorted(r.line for r in g.recommend_report_lines(hand_sets(spark), [1, 4, 7, 8]).collect())
    assert got == ["1\t5,6", "4\t2,3", "8\t"]


def test_directed_lists_only_count_co_listing(spark):
    sets = g.friend_sets(spark.createDataFrame([(1, "2,3")], "user_id bigint, friends string"))
    assert [tuple(r) for r in g.recommend_friends(sets, [1, 2]).collect()] == [(2, 3, 1)]


def test_mutual_friends_hand(spark):
    sets = hand_sets(spark)

    def ids(a, b):
        return sorted(r.friend_id for r in g.mutual_friends(sets, a, b).collect())

    assert ids(1, 5) == [2, 3]
    assert ids(5, 1) == [2, 3]
    assert ids(1, 2) == [3]
    assert ids(1, 7) == []
    assert ids(1, 42) == []


def test_top_avg_friend_age_hand(spark):
    edges = g.friend_edges(hand_sets(spark))
    top3 = p.top_avg_friend_age(edges, hand_profiles(spark), n=3).orderBy(F.desc("avg_age"), "user_id")
    assert [r.user_id for r in top3.collect()] == [4, 6, 1]
    top1 = p.top_avg_friend_age(edges, hand_profiles(spark), n=1)
    assert [r.user_id for r in top1.collect()] == [4]
    avg = {r.user_id: round(r.avg_age, 2) for r in p.average_friend_age(edges, p.member_ages(hand_profiles(spark))).collect()}
    assert avg == {1: 46.0, 2: 29.33, 3: 26.0, 4: 56.0, 5: 41.0, 6: 56.0, 8: 20.0, 9: 21.0}


def test_disagreeing_profiles_make_age_unknown(spark):
    rows = [(1, "1/1/1980"), (1, "1/1/1980"), (2, "1/1/1980"), (2, "2/2/1981"), (3, "1/1/1980"), (3, "bad"), (4, None)]
    prof = spark.createDataFrame(rows, "user_id bigint, dob string")
    assert sorted(tuple(r) for r in p.member_ages(prof).collect()) == [(1, 36)]


# ---- brute force on random directed graphs -------------------------------------------------------


def brute_sets(lists):
    return {u: set(fs) - {u} for u, fs in lists.items()}


def brute_counts(sets):
    counts = {}
    for owner, s in sets.items():
        for t, c in itertools.permutations(sorted(s), 2):
            counts[(t, c)] = counts.get((t, c), 0) + 1
    return counts


def brute_top(sets, k):
    counts = brute_counts(sets)
    out = []
    for t in sets:
        cands = [(c, n) for (tt, c), n in counts.items() if tt == t and c not in sets[t]]
        cands.sort(key=lambda x: (-x[1], x[0]))
        out += [(t, i + 1, c, n) for i, (c, n) in enumerate(cands[:k])]
    return sorted(out)


graphs = st.dictionaries(
    st.integers(1, 14), st.lists(st.integers(1, 18), max_size=12), min_size=1, max_size=12
)


def to_df(spark, lists):
    return spark.createDataFrame([(u, ",".join(map(str, fs))) for u, fs in lists.items()], "user_id bigint, friends string")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(graphs, st.integers(1, 5))
def test_recommend_top_matches_brute_force(spark, lists, heavy):
    sets = g.friend_sets(to_df(spark, lists))
    got = sorted(tuple(r) for r in g.recommend_top(sets, k=3, heavy_list_size=heavy).collect())
    assert got == brute_top(brute_sets(lists), 3)


def test_edges_and_rejected_tokens_are_written_in_one_pass(spark, tmp_path):
    # Made-up lists, one with a token that is no number; then a table without rows.
    lists = spark.createDataFrame([(1, "2,3,x"), (2, None), (3, "1")], "user_id bigint, friends string")
    for name, rows, want in (("some", lists, [(1, 2), (1, 3), (3, 1)]), ("none", lists.where("false"), [])):
        rows.write.parquet(str(tmp_path / name / "friend_lists.parquet"))
        edges = jobs.friend_edges_job(spark, str(tmp_path / name), str(tmp_path / name / "out"))
        assert sorted(map(tuple, edges.collect())) == want
    rejected = spark.read.parquet(str(tmp_path / "some" / "out" / "friends")).where("kind = 'rejected'")
    assert [(r.user_id, r.n_rejected) for r in rejected.collect()] == [(1, 1)]


def test_recommend_top_with_hub_lists(spark):
    rnd = random.Random(7)
    lists = {u: rnd.sample(range(1, 60), rnd.randint(0, 6)) for u in range(1, 50)}
    lists[3] = list(range(1, 60))
    lists[11] = list(range(20, 60))
    lists[12] = list(range(1, 30))
    sets = g.friend_sets(to_df(spark, lists))
    got = sorted(tuple(r) for r in g.recommend_top(sets, k=10, heavy_list_size=10).collect())
    assert got == brute_top(brute_sets(lists), 10)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(graphs)
def test_recommend_and_mutual_counts_match_brute_force(spark, lists):
    sets_df = g.friend_sets(to_df(spark, lists))
    sets = brute_sets(lists)
    targets = sorted(sets)[:4]
    counts = brute_counts(sets)
    want = sorted((t, c, n) for (t, c), n in counts.items() if t in targets and c not in sets.get(t, set()))
    assert sorted(tuple(r) for r in g.recommend_friends(sets_df, targets).collect()) == want
    mutual = sorted((u, f, len(sets[u] & sets.get(f, set()))) for u in sets for f in sets[u])
    assert sorted(tuple(r) for r in g.mutual_friend_counts(sets_df).collect()) == mutual


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(graphs, st.integers(1, 14), st.integers(1, 14))
def test_mutual_friends_symmetric(spark, lists, a, b):
    sets_df = g.friend_sets(to_df(spark, lists))
    ab = sorted(r.friend_id for r in g.mutual_friends(sets_df, a, b).collect())
    ba = sorted(r.friend_id for r in g.mutual_friends(sets_df, b, a).collect())
    sets = brute_sets(lists)
    assert ab == ba == sorted(sets.get(a, set()) & sets.get(b, set()))


def test_unreciprocated_and_degrees(spark):
    sets = hand_sets(spark)
    edges = g.friend_edges(sets)
    # Every hand-made list is returned by the other member.
    assert sorted(tuple(r) for r in g.unreciprocated(edges).collect()) == []
    lopsided = g.friend_sets(spark.createDataFrame([(1, "2,3"), (2, "1")], "user_id bigint, friends string"))
    assert sorted(tuple(r) for r in g.unreciprocated(g.friend_edges(lopsided)).collect()) == [(1, 3)]
    degrees = {r.degree: r.n_members for r in g.degree_distribution(sets).collect()}
    assert degrees == {3: 3, 2: 2, 1: 3, 0: 1}


def test_reverse_edges_are_keyed_by_friend(spark):
    edges = g.friend_edges(hand_sets(spark), reverse=True)
    assert edges.columns == ["friend_id", "user_id"]
    assert sorted(r.user_id for r in edges.where("friend_id = 4").collect()) == [1, 6]


def test_targets_as_a_table(spark):
    sets = hand_sets(spark)
    table = spark.createDataFrame([(1,), (4,), (7,), (8,), (4,)], "user_id bigint")
    got = sorted(tuple(r) for r in g.recommend_friends(sets, table).collect())
    assert got == sorted(tuple(r) for r in g.recommend_friends(sets, [1, 4, 7, 8]).collect())
    pairs = sorted(tuple(r) for r in g.co_listed_pairs(sets, table).collect())
    assert pairs == sorted(tuple(r) for r in g.co_listed_pairs(sets, [1, 4, 7, 8]).collect())
    lines = sorted(r.line for r in g.recommend_report_lines(sets, table).collect())
    assert lines == ["1\t5,6", "4\t2,3", "8\t"]


def test_top_n_candidates_of_chosen_targets(spark):
    got = sorted(tuple(r) for r in g.recommend_friends(hand_sets(spark), [1, 4], top_n=1).collect())
    assert got == [(1, 5, 2), (4, 2, 1)]


def brute_distances(sets, source):
    found, level = {source: 0}, [source]
    while level:
        level = sorted({f for u in level for f in sets.get(u, ())} - set(found))
        found |= {f: max(found.values()) + 1 for f in level}
    return sorted(found.items())


def test_distances_follow_the_lists_one_way(spark):
    rnd = random.Random(5)
    lists = {u: rnd.sample(range(1, 60), rnd.randint(0, 2)) for u in range(1, 50)}
    sets = g.friend_sets(to_df(spark, lists))
    for source in (1, 99):
        got = sorted(tuple(r) for r in g.distances_from(sets, source).collect())
        assert got == brute_distances(brute_sets(lists), source)


def test_distances_along_a_chain_of_many_steps(spark):
    sets = g.friend_sets(to_df(spark, {u: [u + 1] for u in range(1, 13)}))
    assert sorted(tuple(r) for r in g.distances_from(sets, 1).collect()) == [(u, u - 1) for u in range(1, 14)]


def test_influence_solves_its_equations(spark):
    rnd = random.Random(9)
    lists = {u: rnd.sample(range(1, 40), rnd.randint(0, 5)) for u in range(1, 31)}
    sets = brute_sets(lists)
    ids = sorted(set(sets) | {f for fs in sets.values() for f in fs})
    place = {u: i for i, u in enumerate(ids)}
    walk = np.full((len(ids), len(ids)), 1 / len(ids))
    for u, fs in sets.items():
        if fs:
            walk[:, place[u]] = 0
            walk[[place[f] for f in fs], place[u]] = 1 / len(fs)
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * walk, np.full(len(ids), 0.15 / len(ids)))
    got = {r.user_id: r.score for r in g.influence(g.friend_sets(to_df(spark, lists))).collect()}
    assert sorted(got) == ids
    assert np.allclose([got[u] for u in ids], want, rtol=1e-3, atol=0)


def test_influence_without_members(spark):
    empty = g.friend_sets(spark.createDataFrame([], "user_id bigint, friends string"))
    assert g.influence(empty).collect() == []
