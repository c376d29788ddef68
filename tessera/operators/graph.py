"""Friend-graph operators over friend sets.

A *friend set* table has one row per member: ``user_id`` and ``friends`` (ARRAY<BIGINT>, distinct,
ascending, never holding the member's own id). ``friend_sets`` builds it from the raw lists. Lists
are directed: nothing here makes them symmetric.

Skew: a few members sit in a large share of all lists and have very long lists of their own. The
operators below never emit all pairs of a long list. Pair counting for everybody splits lists by
length and handles the long ones by membership signatures instead (``recommend_top``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import id_set, rejected_tokens
from tessera.operators.relational import positions_within
from tessera.session import shared_dir


def friend_sets(lists: DataFrame, user_col: str = "user_id", text_col: str = "friends") -> DataFrame:
    """Parse comma-separated friend lists: ``user_id, friends ARRAY<BIGINT>, n_rejected INT``.

    Tokens are blank-trimmed; empty ones are ignored; those that are not whole 64-bit integers are
    dropped and counted in ``n_rejected``; repeats and the member's own id are dropped. Null or empty
    text gives an empty set. One output row per input row (a narrow map, no shuffle).
    """
    return lists.select(
        F.col(user_col).alias("user_id"),
        id_set(F.col(text_col), F.col(user_col)).alias("friends"),
        rejected_tokens(F.col(text_col)).alias("n_rejected"),
    )


def friend_edges(sets: DataFrame, reverse: bool = False) -> DataFrame:
    """One row per (user_id, friend_id) of a friend set table; with ``reverse`` the rows are
    keyed by the friend instead: ``friend_id, user_id``.

    Sets are already distinct and member ids are unique in the lists, so no shuffle is needed.
    """
    edges = sets.select("user_id", F.explode("friends").alias("friend_id"))
    return edges.select("friend_id", "user_id") if reverse else edges


def _target_array(targets: Iterable[int]):
    ids = sorted({int(t) for t in targets})
    return F.array(*[F.lit(t).cast("bigint") for t in ids]).cast("array<bigint>"), ids


def _listed_targets(sets: DataFrame, targets) -> DataFrame:
    """(lister_id, friends, user_id) for every list and every target it holds.

    A short literal list of targets is matched inside each row; a DataFrame of targets
    (``user_id``) is matched with a join, for target sets too large to write out.
    """
    if isinstance(targets, DataFrame):
        entries = sets.select(F.col("user_id").alias("lister_id"), "friends", F.explode("friends").alias("user_id"))
        return entries.join(targets.select("user_id").distinct(), "user_id", "left_semi").select("lister_id", "friends", "user_id")
    arr, _ = _target_array(targets)
    hits = sets.select(
        F.col("user_id").alias("lister_id"), "friends", F.array_intersect("friends", arr).alias("hit")
    ).where(F.size("hit") > 0)
    return hits.select("lister_id", "friends", F.explode("hit").alias("user_id"))


def co_listed_pairs(sets: DataFrame, targets) -> DataFrame:
    """For each target t: (t, other o, lister l) where l's set holds both t and o and o != t.

    Each list is expanded only for the targets it holds, so the work is linear in the total length
    of the lists that mention a target; direct friends of t are not removed. ``targets`` is a list
    of ids or a DataFrame with a ``user_id`` column.
    """
    return _listed_targets(sets, targets).select(
        "user_id", F.explode("friends").alias("other_id"), "lister_id"
    ).where(F.col("other_id") != F.col("user_id"))


def recommend_friends(sets: DataFrame, targets, top_n: int | None = None) -> DataFrame:
    """Candidates of each target: ids co-listed with it in some set but not in its own set.

    ``user_id, candidate_id, mutual_count`` where the count is the number of listing members.
    Partial aggregation runs before the shuffle; the anti-join reads only the targets' own sets.
    ``targets`` is a list of ids or a DataFrame with a ``user_id`` column. ``top_n`` keeps the candidates
    with the highest counts of each target, the smaller ids on a tie.
    """
    counts = (
        co_listed_pairs(sets, targets)
        .groupBy("user_id", F.col("other_id").alias("candidate_id"))
        .agg(F.count(F.lit(1)).alias("mutual_count"))
    )
    if isinstance(targets, DataFrame):
        own_sets = sets.join(targets.select("user_id").distinct(), "user_id", "left_semi")
    else:
        own_sets = sets.where(F.col("user_id").isin(_target_array(targets)[1]))
    own = friend_edges(own_sets).select("user_id", F.col("friend_id").alias("candidate_id"))
    found = counts.join(own, ["user_id", "candidate_id"], "left_anti")
    if top_n is None:
        return found
    w = Window.partitionBy("user_id").orderBy(F.desc("mutual_count"), F.asc("candidate_id"))
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n).drop("rank")


def recommend_report_lines(sets: DataFrame, targets) -> DataFrame:
    """Report lines ``<target>\t<candidate ids ascending, comma-joined>``.

    One line per target that occurs in some set or has a non-empty set of its own; a target with no
    candidates gives its id and a tab. Candidate lists are bounded by the co-listing of one target.
    ``targets`` is a list of ids or a DataFrame with a ``user_id`` column.
    """
    recs = recommend_friends(sets, targets)
    listed = _listed_targets(sets, targets).select("user_id").distinct()
    if isinstance(targets, DataFrame):
        own_sets = sets.join(targets.select("user_id").distinct(), "user_id", "left_semi")
    else:
        own_sets = sets.where(F.col("user_id").isin(_target_array(targets)[1]))
    own = own_sets.where(F.size("friends") > 0).select("user_id")
    present = listed.unionByName(own).distinct()
    grouped = recs.groupBy("user_id").agg(F.array_sort(F.collect_list("candidate_id")).alias("c"))
    return (
        present.join(grouped, "user_id", "left")
        .select(
            F.concat(
                F.col("user_id").cast("string"),
                F.lit("\t"),
                F.coalesce(F.array_join(F.col("c").cast("array<string>"), ","), F.lit("")),
            ).alias("line")
        )
    )


def mutual_friends(sets: DataFrame, a: int, b: int) -> DataFrame:
    """Distinct ids in both a's and b's sets (``friend_id``); a and b need not be friends."""
    edges = friend_edges(sets.where(F.col("user_id").isin(int(a), int(b))))
    left = edges.where(F.col("user_id") == int(a)).select("friend_id")
    right = edges.where(F.col("user_id") == int(b)).select("friend_id")
    return left.intersect(right)


def mutual_friend_details(sets: DataFrame, profiles: DataFrame, a: int, b: int, columns: tuple[str, ...] = ("first_name",)) -> DataFrame:
    """Profile fields of the mutual friends of a and b, one row per distinct (id, fields)."""
    ids = mutual_friends(sets, a, b).withColumnRenamed("friend_id", "user_id")
    return profiles.select("user_id", *columns).join(ids, "user_id", "left_semi").distinct()


def mutual_friend_counts(sets: DataFrame) -> DataFrame:
    """For every edge (u, f): how many ids are in both u's and f's sets (``mutual_count``).

    Two members who list each other are counted once. The ids of the shorter of both sets are looked up
    in the longer one, so an edge into a member with a huge list costs the length of the other list.
    Edges without overlap (or whose friend has no list) get 0.

    The tables are joined by merging: estimates from the small compressed lists would have their many more
    edges collected and broadcast.
    """
    shared_dir(sets.sparkSession)
    sets = sets.select("user_id", "friends").checkpoint()
    edges = friend_edges(sets).hint("merge")
    length = F.struct(F.size("friends").alias("n"), "user_id")
    own = sets.select("user_id", length.alias("own"), F.explode("friends").alias("friend_id"))
    listed = F.col("other").isNotNull()
    sided = own.join(sets.select(F.col("user_id").alias("friend_id"), length.alias("other")).hint("merge"), "friend_id", "left").select(
        "user_id",
        "friend_id",
        listed.alias("listed"),
        F.when(listed, F.least("own", "other")["user_id"]).otherwise(F.col("user_id")).alias("short"),
        F.when(listed, F.greatest("own", "other")["user_id"]).otherwise(F.col("friend_id")).alias("long"),
    )
    counts = (
        sided.where("listed").select("short", "long").distinct()
        .join(edges.toDF("short", "mutual_id"), "short")
        .join(edges.toDF("long", "mutual_id"), ["long", "mutual_id"], "left_semi")
        .groupBy("short", "long")
        .agg(F.count(F.lit(1)).alias("mutual_count"))
    )
    return sided.join(counts.hint("merge"), ["short", "long"], "left").select(
        "user_id", "friend_id", F.coalesce("mutual_count", F.lit(0)).cast("bigint").alias("mutual_count")
    )


def recommend_top(sets: DataFrame, k: int = 10, heavy_list_size: int = 1000) -> DataFrame:
    """Top-k recommendations for every member with a list: ``user_id, rank, candidate_id, mutual_count``.

    Candidates and counts are those of ``recommend_friends`` with every member as a target, ranked
    by count descending, then id ascending. Exact, without emitting the pairs of long lists:

    * Light lists (at most ``heavy_list_size`` ids) are expanded into co-listed pairs and counted
      with partial aggregation; their cost is bounded by ``heavy_list_size`` times the edge count.
    * Each member gets a *signature*: the sorted ids of the heavy lists holding it (there are at
      most edges / ``heavy_list_size`` heavy lists). The heavy-list share of a pair's count is the
      size of the overlap of the two signatures.
    * Members met only through heavy lists score by signature alone, so within one signature the
      best are the lowest ids. For each (target, signature) the job takes the first k ids of that
      signature plus as many as the target must skip (itself, its friends, its light candidates),
      via an equi-join on (signature, position) rather than a range join. Positions inside a
      signature are computed without sorting a whole signature group in one task.
    """
    # Six branches read the sets; materialize them once in the shared checkpoint folder.
    shared_dir(sets.sparkSession)
    sets = sets.select("user_id", "friends").checkpoint()
    light = sets.where(F.size("friends") <= heavy_list_size)
    heavy = sets.where(F.size("friends") > heavy_list_size).select(F.col("user_id").alias("lister_id"), "friends")
    targets = sets.select("user_id")
    edges = friend_edges(sets)

    # Signatures: member -> sorted heavy lists that hold it.
    sig = (
        heavy.select("lister_id", F.explode("friends").alias("member"))
        .groupBy("member")
        .agg(F.array_sort(F.collect_list("lister_id")).alias("sig"))
    )
    # Light co-listing counts: each unordered pair is counted once (partial-aggregated before the
    # shuffle), then mirrored, restricted to targets and stripped of direct friends; the table is
    # checkpointed because several branches read it.
    not_friend = edges.select("user_id", F.col("friend_id").alias("candidate_id"))
    half = (
        light.select("friends", F.explode("friends").alias("a"))
        .select("a", F.explode("friends").alias("b"))
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("light_count"))
    )
    light_pairs = (
        half.select(F.col("a").alias("user_id"), F.col("b").alias("candidate_id"), "light_count")
        .unionByName(half.select(F.col("b").alias("user_id"), F.col("a").alias("candidate_id"), "light_count"))
        .join(targets, "user_id", "left_semi")
        .join(not_friend, ["user_id", "candidate_id"], "left_anti")
        .checkpoint()
    )
    sig_t = sig.select(F.col("member").alias("user_id"), F.col("sig").alias("sig_t"))
    sig_c = sig.select(F.col("member").alias("candidate_id"), F.col("sig").alias("sig_c"))
    light_scored = (
        light_pairs.join(sig_t, "user_id", "left")
        .join(sig_c, "candidate_id", "left")
        .select(
            "user_id",
            "candidate_id",
            (
                F.col("light_count")
                + F.coalesce(F.size(F.array_intersect("sig_t", "sig_c")), F.lit(0))
            ).alias("mutual_count"),
            "sig_c",
        )
    )
    # Only light candidates inside some heavy list can meet the heavy-only branch.
    light_in_heavy = light_scored.where(F.col("sig_c").isNotNull())

    # Members ranked by id inside each signature.
    ranked = positions_within(sig.select("sig", F.col("member").alias("candidate_id")), "sig", "candidate_id")
    # Ids each target must skip, attributed to the candidate's signature (an upper bound suffices).
    skip = (
        light_in_heavy.select("user_id", "candidate_id")
        .unionByName(not_friend)
        .unionByName(targets.select("user_id", F.col("user_id").alias("candidate_id")))
        .join(sig_c, "candidate_id")
        .groupBy("user_id", F.col("sig_c").alias("sig"))
        .agg(F.count(F.lit(1)).alias("n_skip"))
    )
    # Each signature once, with the number of members carrying it.
    sig_sizes = sig.groupBy("sig").agg(F.count(F.lit(1)).alias("size"))
    sig_pairs = (
        sig_t.join(targets, "user_id", "left_semi")
        .select("user_id", "sig_t", F.explode("sig_t").alias("lister_id"))
        .join(
            sig_sizes.select("sig", "size", F.explode("sig").alias("lister_id")),
            "lister_id",
        )
        .groupBy("user_id", "sig", "size")
        .agg(F.count(F.lit(1)).alias("score"))
        .join(skip, ["user_id", "sig"], "left")
        .select(
            "user_id",
            "sig",
            "score",
            # No more positions than the signature has members.
            F.least(F.lit(k) + F.coalesce("n_skip", F.lit(0)), F.col("size")).alias("need"),
        )
    )
    heavy_only = (
        sig_pairs.select("user_id", "sig", "score", F.explode(F.sequence(F.lit(1), F.col("need").cast("int"))).alias("pos"))
        .join(ranked, ["sig", "pos"])
        .join(light_in_heavy.select("user_id", "candidate_id"), ["user_id", "candidate_id"], "left_anti")
        .join(not_friend, ["user_id", "candidate_id"], "left_anti")
        .where(F.col("user_id") != F.col("candidate_id"))
        .select("user_id", "candidate_id", F.col("score").alias("mutual_count"))
    )
    scored = light_scored.drop("sig_c").unionByName(heavy_only)
    w = Window.partitionBy("user_id").orderBy(F.desc("mutual_count"), F.asc("candidate_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int"), "candidate_id", F.col("mutual_count").cast("bigint"))
    )


def unreciprocated(edges: DataFrame) -> DataFrame:
    """Edges (u, f) whose reverse (f, u) is not an edge.

    The edges are read twice, so they are materialized once (the lists are parsed once).
    """
    shared_dir(edges.sparkSession)
    edges = edges.checkpoint()
    rev = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return edges.join(rev, ["user_id", "friend_id"], "left_anti")


def dangling_references(edges: DataFrame, lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """Edges whose friend has no list, no profile, or neither: ``user_id, friend_id, missing``.

    The check runs once per distinct friend id; only the dangling ids, usually few, are joined
    back to the edges, so a heavily listed friend who has both never meets the edge table.
    """
    shared_dir(edges.sparkSession)
    edges = edges.checkpoint()
    has_list = lists.select(F.col("user_id").alias("friend_id")).distinct().withColumn("has_list", F.lit(True))
    has_prof = profiles.select(F.col("user_id").alias("friend_id")).distinct().withColumn("has_profile", F.lit(True))
    friends = edges.select("friend_id").distinct()
    missing = (
        F.when(F.col("has_list").isNull() & F.col("has_profile").isNull(), "both")
        .when(F.col("has_list").isNull(), "list")
        .when(F.col("has_profile").isNull(), "profile")
    )
    flagged = (
        friends.join(has_list, "friend_id", "left")
        .join(has_prof, "friend_id", "left")
        .select("friend_id", missing.alias("missing"))
        .where(F.col("missing").isNotNull())
    )
    return edges.join(flagged, "friend_id").select("user_id", "friend_id", "missing")


def distances_from(sets: DataFrame, source: int) -> DataFrame:
    """Fewest friendship steps from ``source`` to every id it reaches: ``user_id, distance``.

    Breadth-first along the direction of the lists, one step for all members of a level at a time. Each
    level is checkpointed, so a step reads the lists and the ids reached so far and repeats no earlier one.
    """
    spark = sets.sparkSession
    shared_dir(spark)
    sets = sets.where(F.size("friends") > 0).select("user_id", "friends").checkpoint()
    level = spark.range(1).select(F.lit(int(source)).cast("bigint").alias("user_id"), F.lit(0).alias("distance"))
    reached, steps = level, 0
    while steps == 0 or not level.isEmpty():
        steps += 1
        met = sets.join(level.select("user_id"), "user_id", "left_semi").select(F.explode("friends").alias("user_id")).distinct()
        level = met.join(reached, "user_id", "left_anti").withColumn("distance", F.lit(steps)).checkpoint()
        reached = reached.unionByName(level)
        if steps % 10 == 0:
            reached = reached.checkpoint()
    return reached


def influence(sets: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """How central every member is, as the long-run share of a walk along friend lists: ``user_id, score``.

    The walk follows a random friend with probability ``damping`` and otherwise, or where there is no
    friend, goes on at any member. Scores sum to 1. Steps are repeated until none changes a score by more than
    ``tolerance`` of it; changes shrink by ``damping`` a step or faster, which bounds what is still missing. Only two
    numbers a step reach the driver. Ids that occur only in lists are members too.
    """
    shared_dir(sets.sparkSession)
    lists = sets.where(F.size("friends") > 0).select("user_id", "friends").checkpoint()
    ids = sets.select("user_id").unionByName(friend_edges(lists).select(F.col("friend_id").alias("user_id"))).distinct().checkpoint()
    n = ids.count()
    scores, change = ids.withColumn("score", F.lit(1.0 / max(n, 1))), 1.0 if n else 0.0
    while change > tolerance:
        given = lists.join(scores, "user_id").select(
            F.explode("friends").alias("user_id"), (F.col("score") * damping / F.size("friends")).alias("flow"), F.lit(0.0).alias("old")
        )
        kept = scores.select("user_id", F.lit(0.0).alias("flow"), F.col("score").alias("old"))
        flows = given.unionByName(kept).groupBy("user_id").agg(F.sum("flow").alias("flow"), F.sum("old").alias("old")).checkpoint()
        # What no list passes on is spread evenly over all members.
        rest = (1.0 - flows.agg(F.sum("flow")).first()[0]) / n
        scores = flows.select("user_id", (F.col("flow") + rest).alias("score"), "old")
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0]
    return scores.select("user_id", "score")


def degree_distribution(sets: DataFrame) -> DataFrame:
    """How many members have each number of friends: ``degree, n_members``."""
    return (
        sets.select(F.size("friends").cast("bigint").alias("degree"))
        .groupBy("degree")
        .agg(F.count(F.lit(1)).alias("n_members"))
    )


def degree_quantiles(sets: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Approximate degree quantiles with Spark's mergeable percentile sketch: ``quantile, degree``.

    The rank error is at most 1 / ``accuracy`` of the member count.
    """
    qs = list(quantiles)
    agg = sets.select(F.size("friends").cast("bigint").alias("degree")).agg(
        F.percentile_approx("degree", qs, accuracy).alias("v")
    )
    return agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("degree"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.degree").cast("bigint").alias("degree"))
