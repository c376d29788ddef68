"""Member profiles: birth dates, ages, and validation of repeated or unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import age_fraction, age_years, birth_date, birth_date_problem

PROFILE_FIELDS = ("user_id", "first_name", "last_name", "street", "city", "state", "zip", "country", "login", "dob")


def profile_ages(profiles: DataFrame, as_of_year: int = 2016, as_of_month: int = 3) -> DataFrame:
    """One row per distinct (user_id, dob): the parsed date and the age in whole and fractional years."""
    d = profiles.select("user_id", "dob").distinct().withColumn("birth_date", birth_date("dob"))
    return d.select(
        "user_id",
        "dob",
        "birth_date",
        age_years("birth_date", as_of_year).alias("age_years"),
        age_fraction("birth_date", as_of_year, as_of_month).alias("age_fraction"),
    )


def invalid_birth_dates(profiles: DataFrame) -> DataFrame:
    """Distinct (user_id, dob) whose birth date cannot be used, with ``reason``."""
    d = profiles.select("user_id", "dob").distinct()
    return d.select("user_id", "dob", birth_date_problem("dob").alias("reason")).where(F.col("reason").isNotNull())


def member_ages(profiles: DataFrame, as_of_year: int = 2016) -> DataFrame:
    """``user_id, age`` for members whose profile rows all give the same real birth date.

    A member with any unusable date, or with rows that disagree, has no known age and no row.
    """
    dated = profiles.select("user_id", birth_date("dob").alias("born"))
    agg = dated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("born").alias("n_dated"), F.min("born").alias("lo"), F.max("born").alias("hi")
    )
    return agg.where((F.col("n") == F.col("n_dated")) & (F.col("lo") == F.col("hi"))).select(
        "user_id", age_years("lo", as_of_year).alias("age")
    )


def profile_duplicates(profiles: DataFrame) -> DataFrame:
    """Members with at least two profile rows: ``user_id, n_rows, n_distinct`` (nulls compare equal)."""
    fields = [c for c in PROFILE_FIELDS if c in profiles.columns]
    per_row = profiles.groupBy(*fields).agg(F.count(F.lit(1)).alias("c"))
    return (
        per_row.groupBy("user_id")
        .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
        .select("user_id", F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"))
    )


def friend_ages(edges: DataFrame, ages: DataFrame) -> DataFrame:
    """Each edge whose friend has a known age: ``user_id, friend_id, friend_age``."""
    a = ages.select(F.col("user_id").alias("friend_id"), F.col("age").alias("friend_age"))
    return edges.join(a, "friend_id").select("user_id", "friend_id", F.col("friend_age").cast("int"))


def average_friend_age(edges: DataFrame, ages: DataFrame) -> DataFrame:
    """Mean age of each member's friends of known age: ``user_id, n_friends, avg_age, age_sum``."""
    return friend_ages(edges, ages).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_friends"),
        F.avg("friend_age").alias("avg_age"),
        F.sum("friend_age").alias("age_sum"),
    )


def top_avg_friend_age(edges: DataFrame, profiles: DataFrame, n: int = 20, as_of_year: int = 2016) -> DataFrame:
    """The n members whose friends are oldest on average, with their own address.

    Ranked by average descending, then id; the cut happens first, then the address is joined, so a
    winner without a profile gives no row. ``user_id, street, city, state, avg_age, n_friends, age_sum``.
    """
    avg = average_friend_age(edges, member_ages(profiles, as_of_year))
    # The cut holds at most n rows, so broadcasting it is safe at any scale; only the winners'
    # profile rows reach the distinct.
    top = F.broadcast(avg.orderBy(F.desc("avg_age"), F.asc("user_id")).limit(n))
    return (
        profiles.select("user_id", "street", "city", "state")
        .join(top, "user_id")
        .distinct()
        .select("user_id", "street", "city", "state", "avg_age", "n_friends", "age_sum")
    )
