"""Friend-graph jobs over ``friend_lists`` and ``profiles``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import birth_date_problem, half_up_text
from tessera.operators import graph as g
from tessera.operators import profiles as p
from tessera.operators.communities import communities
from tessera.operators.reach import member_reach
from tessera.operators.same_person import same_people
from tessera.session import run_dir, write_lines, write_table
from tessera.sources.tables import load

DEFAULT_TARGETS = (1, 2, 3, 11, 36, 50, 51, 75, 100, 101)


def _sets(spark: SparkSession, data_dir: str) -> DataFrame:
    # Friend lists are long texts to parse, so their scan is spread over all cores.
    return g.friend_sets(load(spark, data_dir, "friend_lists", spread=True))


def friend_edges_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every friend list into distinct (user_id, friend_id) edges and write the edge table.

    The lists are parsed once. Beside the edges (``kind=edge``) the table has a row (``kind=rejected``) for each
    member with tokens that were not whole integers, and how many. Returns the edges.
    """
    out = out_dir or run_dir(spark, "friend_edges")
    edges = F.transform("friends", lambda f: F.struct(F.lit("edge").alias("kind"), f.alias("friend_id"), F.lit(None).cast("int").alias("n_rejected")))
    rejected = F.array(F.struct(F.lit("rejected").alias("kind"), F.lit(None).cast("bigint").alias("friend_id"), "n_rejected"))
    rows = F.when(F.col("n_rejected") > 0, F.concat(edges, rejected)).otherwise(edges)
    written = write_table(_sets(spark, data_dir).select("user_id", F.inline(rows)), f"{out}/friends", ["kind"])
    return written.where("kind = 'edge'").select("user_id", "friend_id")


def recommend_friends_job(
    spark: SparkSession, data_dir: str, targets: Iterable[int] = DEFAULT_TARGETS, out_dir: str | None = None, top_n: int | None = None
) -> DataFrame:
    """Friend candidates of the given targets (all, or the ``top_n`` of each) with their co-listing counts, written as a table."""
    out = out_dir or run_dir(spark, "recommend_friends")
    return write_table(g.recommend_friends(_sets(spark, data_dir), targets, top_n), f"{out}/recommendations")


def recommend_friends_report_job(spark: SparkSession, data_dir: str, targets: Iterable[int] = DEFAULT_TARGETS, out_dir: str | None = None) -> DataFrame:
    """Text report, one line per target: id, tab, candidate ids ascending. Written as a text folder."""
    out = out_dir or run_dir(spark, "recommend_friends_report")
    return write_lines(g.recommend_report_lines(_sets(spark, data_dir), targets), f"{out}/report")


def recommend_friends_all_job(spark: SparkSession, data_dir: str, k: int = 10, heavy_list_size: int = 1000) -> DataFrame:
    """Top-k recommendations for every member with a list, ranked by shared lists."""
    return g.recommend_top(_sets(spark, data_dir), k=k, heavy_list_size=heavy_list_size)


def co_listed_pairs_job(spark: SparkSession, data_dir: str, targets: Iterable[int] = DEFAULT_TARGETS) -> DataFrame:
    """(target, other member, lister) for every list holding both."""
    return g.co_listed_pairs(_sets(spark, data_dir), targets)


def mutual_friends_job(spark: SparkSession, data_dir: str, a: int = 3, b: int = 11, out_dir: str | None = None) -> DataFrame:
    """Ids in both members' friend sets, written as exactly one file in ascending order."""
    out = out_dir or run_dir(spark, "mutual_friends")
    ids = g.mutual_friends(_sets(spark, data_dir), a, b)
    lines = ids.select(F.col("friend_id").cast("string").alias("line"), "friend_id")
    write_lines(lines, f"{out}/mutual", single_file=True, order_by=["friend_id"])
    return spark.read.schema("friend_id bigint").csv(f"{out}/mutual")


def mutual_friend_details_job(spark: SparkSession, data_dir: str, a: int = 3, b: int = 11, columns: tuple[str, ...] = ("first_name",)) -> DataFrame:
    """Mutual friends of two members with their first names, or other ``columns`` of their profiles."""
    return g.mutual_friend_details(_sets(spark, data_dir), load(spark, data_dir, "profiles"), a, b, columns)


def top_avg_friend_age_job(spark: SparkSession, data_dir: str, n: int = 20, as_of_year: int = 2016) -> DataFrame:
    """The n members whose friends are oldest on average, with street, city and state."""
    top = p.top_avg_friend_age(g.friend_edges(_sets(spark, data_dir)), load(spark, data_dir, "profiles"), n, as_of_year)
    return top.select("user_id", "street", "city", "state", "avg_age")


def top_avg_friend_age_report_job(spark: SparkSession, data_dir: str, n: int = 20, as_of_year: int = 2016, out_dir: str | None = None) -> DataFrame:
    """Report lines ``id, street, city, state, avg`` with the average to two decimals (half up)."""
    out = out_dir or run_dir(spark, "top_avg_friend_age_report")
    top = p.top_avg_friend_age(g.friend_edges(_sets(spark, data_dir)), load(spark, data_dir, "profiles"), n, as_of_year)
    line = F.concat_ws(
        ", ",
        F.col("user_id").cast("string"),
        F.coalesce("street", F.lit("")),
        F.coalesce("city", F.lit("")),
        F.coalesce("state", F.lit("")),
        half_up_text("age_sum", "n_friends", 2),
    ).alias("line")
    return write_lines(top.select(line), f"{out}/report")


def friend_ages_job(spark: SparkSession, data_dir: str, as_of_year: int = 2016) -> DataFrame:
    """Each member with the age of each friend whose age is known."""
    ages = p.member_ages(load(spark, data_dir, "profiles"), as_of_year)
    return p.friend_ages(g.friend_edges(_sets(spark, data_dir)), ages)


def average_friend_age_job(spark: SparkSession, data_dir: str, as_of_year: int = 2016) -> DataFrame:
    """Mean friend age per member with at least one friend of known age."""
    ages = p.member_ages(load(spark, data_dir, "profiles"), as_of_year)
    return p.average_friend_age(g.friend_edges(_sets(spark, data_dir)), ages).select("user_id", "n_friends", "avg_age")


def profile_ages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth date and age as of March 2016 for each distinct (user_id, dob)."""
    return p.profile_ages(load(spark, data_dir, "profiles"))


def mutual_friend_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every edge, how many ids both members list."""
    return g.mutual_friend_counts(_sets(spark, data_dir))


def unreciprocated_friendships_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose reverse edge does not exist."""
    return g.unreciprocated(g.friend_edges(_sets(spark, data_dir)))


def dangling_friend_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose friend has no list, no profile, or neither."""
    lists = load(spark, data_dir, "friend_lists", spread=True)
    return g.dangling_references(g.friend_edges(g.friend_sets(lists)), lists, load(spark, data_dir, "profiles"))


def degrees_of_separation_job(spark: SparkSession, data_dir: str, source: int = 1) -> DataFrame:
    """How many friendship steps every member that ``source`` reaches is away from it."""
    return g.distances_from(_sets(spark, data_dir), source)


def member_influence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central every member is: listed by many members who are central themselves."""
    return g.influence(_sets(spark, data_dir))


def member_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many others every member reaches within one, two and three friendship steps."""
    return member_reach(_sets(spark, data_dir))


def friend_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of every member: many friendships inside, few to the outside."""
    sets = _sets(spark, data_dir)
    return communities(g.friend_edges(sets), sets)


def members_with_several_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who share their birth date and, but for a few characters, their name with another one."""
    return same_people(load(spark, data_dir, "profiles"))


def friend_degree_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of members per friend count."""
    return g.degree_distribution(_sets(spark, data_dir))


def approx_degree_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of friends per member."""
    return g.degree_quantiles(_sets(spark, data_dir))


def profile_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with more than one profile row."""
    return p.profile_duplicates(load(spark, data_dir, "profiles"))


def invalid_birth_dates_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile rows whose birth date is unusable, with the reason; kept apart from clean rows.

    Writes all profiles in one pass, those with a usable date to ``status=clean`` and the rest to
    ``status=rejected``, and returns the distinct (user_id, dob, reason) rows of the rejected ones.
    """
    out = out_dir or run_dir(spark, "invalid_birth_dates")
    profiles = load(spark, data_dir, "profiles").withColumn("reason", birth_date_problem("dob"))
    status = F.when(F.col("reason").isNull(), "clean").otherwise("rejected")
    written = write_table(profiles.withColumn("status", status), f"{out}/profiles", ["status"])
    return written.where("status = 'rejected'").select("user_id", "dob", "reason").distinct()
