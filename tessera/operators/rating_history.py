"""Questions about ratings over time: the average before each rating, and audiences of any span of months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ratings import utc_month, valid_ratings

#: Seconds of one movie's ratings that one task orders.
SPAN = 86_400


def ratings_against_average(ratings: DataFrame, span: int = SPAN) -> DataFrame:
    """Every valid rating with a known time, and ``n_before`` and ``avg_before`` of its movie's strictly earlier ones.

    A movie's ratings are cut into spans of time. Sums per span give what came before it, and only the ratings
    within a span are put in order, so the busiest movie is spread over as many tasks as it has spans.
    """
    rows = valid_ratings(ratings).where(F.col("rated_at").isNotNull()).select("user_id", "movie_id", "rating", "rated_at")
    rows = rows.withColumn("span", F.col("rated_at") - F.pmod("rated_at", F.lit(span)))
    spans = rows.groupBy("movie_id", "span").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    earlier = Window.partitionBy("movie_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("movie_id", "span", F.sum("n").over(earlier).alias("n"), F.sum("total").over(earlier).alias("total"))
    inside = Window.partitionBy("movie_id", "span").orderBy("rated_at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"own_n": F.count(F.lit(1)).over(inside), "own_total": F.sum("rating").over(inside)})
    n = F.coalesce("n", F.lit(0)) + F.col("own_n")
    total = F.coalesce("total", F.lit(0)) + F.coalesce("own_total", F.lit(0))
    return rows.join(spans, ["movie_id", "span"]).select(
        "user_id", "movie_id", "rating", "rated_at", n.alias("n_before"), F.when(n > 0, total / n).alias("avg_before")
    )


def monthly_audiences(ratings: DataFrame, places: int = 12) -> DataFrame:
    """A sketch of the different raters of every movie and UTC month: ``movie_id, month, raters``.

    Sketches can be merged, so the table answers for any span of months. With 2^``places`` registers an estimate's standard
    error is about 1.6 percent at 12 places.
    """
    rows = valid_ratings(ratings).where(F.col("rated_at").isNotNull())
    return rows.groupBy("movie_id", utc_month("rated_at").alias("month")).agg(F.hll_sketch_agg("user_id", F.lit(places)).alias("raters"))


def months_between(first: str, last: str) -> list[str]:
    """All months from ``first`` to ``last``, both included, as ``yyyy-MM``."""
    number = lambda month: int(month[:4]) * 12 + int(month[5:]) - 1
    return [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(number(first), number(last) + 1)]


def audience_by_period(audiences: DataFrame, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """About how many different raters every movie had in each of the ``periods`` (first and last month).

    ``first_month, last_month, movie_id, approx_raters``, from the table of ``monthly_audiences`` alone; movies without a rating in a
    period have no row.
    """
    months = [(first, last, month) for first, last in dict.fromkeys(periods) for month in months_between(first, last)]
    asked = audiences.sparkSession.createDataFrame(months, "first_month string, last_month string, month string")
    merged = audiences.join(F.broadcast(asked), "month").groupBy("first_month", "last_month", "movie_id").agg(F.hll_union_agg("raters").alias("raters"))
    return merged.select("first_month", "last_month", "movie_id", F.greatest(F.hll_sketch_estimate("raters"), F.lit(1)).cast("bigint").alias("approx_raters"))
