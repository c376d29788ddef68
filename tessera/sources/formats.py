"""Readers for the delimited text formats the raw data arrives in.

Every reader declares its schema (nothing is inferred) and returns ``(rows, rejects)``: the parsed
rows, and the lines that do not fit the format with a ``reason``. Lines are read with Spark's text
or CSV sources, so files split across tasks like any other input.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import birth_date, id_set, rejected_tokens, whole_integer
from tessera.operators.relational import flatten_bag

# A separator that never occurs in text lines: reading CSV with it yields whole lines, decoded
# with the requested character encoding (Spark's plain text source reads UTF-8 only).
_LINE_SEP = "\u0001"


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """One ``value`` row per line of the text files at ``path``."""
    if encoding.upper().replace("-", "") == "UTF8":
        return spark.read.schema("value string").text(path)
    return spark.read.csv(path, schema="value string", sep=_LINE_SEP, quote="", escape="", encoding=encoding)


def _fields(sep: str) -> F.Column:
    return F.split(F.col("value"), re.escape(sep), -1)


def _blank_to_null(c: F.Column) -> F.Column:
    return F.when(c != "", c)


def read_adjacency(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Adjacency lines ``id<TAB>a,b,c``: ``user_id, friends ARRAY<BIGINT>, n_rejected``.

    Friends are the distinct whole-integer ids, ascending, without the member's own id; a bare
    tab or a missing tab gives an empty array; fields after a second tab are ignored. Lines whose
    first field is not a whole integer are rejected.
    """
    lines = read_lines(spark, path).select("value", _fields("\t").alias("f"))
    parsed = lines.select("value", whole_integer(F.get(F.col("f"), 0)).alias("user_id"), F.get(F.col("f"), 1).alias("text"))
    ok = parsed.where(F.col("user_id").isNotNull())
    rows = ok.select(
        "user_id",
        id_set(F.col("text"), F.col("user_id")).alias("friends"),
        rejected_tokens(F.col("text")).alias("n_rejected"),
    )
    rejects = parsed.where(F.col("user_id").isNull()).select(F.col("value").alias("line"), F.lit("bad_id").alias("reason"))
    return rows, rejects


PROFILE_COLUMNS = ("user_id", "first_name", "last_name", "street", "city", "state", "zip", "country", "login", "dob")


def read_profiles(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Headerless, unquoted ten-field comma-separated profiles.

    Fields are taken exactly (blanks kept); an empty field is null; ``birth_date`` is the parsed
    ``M/d/yyyy`` date or null. A line with other than ten fields (a comma inside a value) or a
    non-integer id is rejected.
    """
    lines = read_lines(spark, path).select("value", _fields(",").alias("f"))
    n = len(PROFILE_COLUMNS)
    uid = whole_integer(F.get(F.col("f"), 0))
    reason = F.when(F.size("f") != n, F.lit("field_count")).when(uid.isNull(), F.lit("bad_id"))
    checked = lines.withColumn("reason", reason)
    ok = checked.where(F.col("reason").isNull())
    cols = [uid.alias("user_id")] + [_blank_to_null(F.get(F.col("f"), i)).alias(c) for i, c in enumerate(PROFILE_COLUMNS) if i > 0]
    rows = ok.select(*cols).select(*[c for c in PROFILE_COLUMNS if c != "dob"], birth_date("dob").alias("birth_date"))
    rejects = checked.where(F.col("reason").isNotNull()).select(F.col("value").alias("line"), "reason")
    return rows, rejects


def read_ratings(spark: SparkSession, path: str, sep: str = "::") -> tuple[DataFrame, DataFrame]:
    """``user::movie::stars::epoch_seconds`` records; clean rows have four whole integers and stars
    1 to 5. Rejects carry ``field_count``, ``not_integer`` or ``rating_out_of_range``."""
    lines = read_lines(spark, path).select("value", _fields(sep).alias("f"))
    u, m, r, t = (whole_integer(F.get(F.col("f"), i)) for i in range(4))
    # A filter on plain columns would parse every field again, several times; what comes out of an array is parsed once.
    # Not by `inline`: for that Spark adds a filter on the array, which parses again.
    parsed = F.array(F.struct(F.size("f").alias("n"), u.alias("user_id"), m.alias("movie_id"), r.try_cast("int").alias("rating"), t.alias("rated_at")))
    parsed = lines.select("value", parsed.alias("parsed")).select("value", F.inline_outer("parsed"))
    unread = F.col("user_id").isNull() | F.col("movie_id").isNull() | F.col("rating").isNull() | F.col("rated_at").isNull()
    reason = (
        F.when(F.col("n") != 4, F.lit("field_count"))
        .when(unread, F.lit("not_integer"))
        .when((F.col("rating") < 1) | (F.col("rating") > 5), F.lit("rating_out_of_range"))
    )
    checked = parsed.withColumn("reason", reason)
    rows = checked.where(F.col("reason").isNull()).select(
        "user_id", "movie_id", "rating", "rated_at", F.timestamp_seconds("rated_at").alias("rated_ts")
    )
    rejects = checked.where(F.col("reason").isNotNull()).select(F.col("value").alias("line"), "reason")
    return rows, rejects


def read_items(spark: SparkSession, path: str, sep: str = "::", encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """``id::title::genres`` catalogue records in the given encoding.

    Titles are kept exactly (commas, other colons, accents, blanks); an empty genres field is null. After
    the id and its separator there must be exactly one place where the separator fits, overlapping
    places counted: ``1::Title:::Drama`` could be split in two ways and is rejected, as is a title or
    genre text that holds the separator. A line whose id is not a whole integer is rejected too.
    """
    lines = read_lines(spark, path, encoding).select("value", F.split("value", re.escape(sep), 2).alias("f"))
    mid, rest = whole_integer(F.get(F.col("f"), 0)), F.get(F.col("f"), 1)
    places = F.coalesce(F.regexp_count(rest, F.lit(f"(?={re.escape(sep)})")), F.lit(0))
    reason = F.when(places != 1, F.lit("field_count")).when(mid.isNull(), F.lit("bad_id"))
    checked = lines.withColumn("reason", reason)
    title_genres = F.split(rest, re.escape(sep), 2)
    rows = checked.where(F.col("reason").isNull()).select(
        mid.alias("movie_id"), F.get(title_genres, 0).alias("title"), _blank_to_null(F.get(title_genres, 1)).alias("genres")
    )
    rejects = checked.where(F.col("reason").isNotNull()).select(F.col("value").alias("line"), "reason")
    return rows, rejects


RATER_SCHEMA = "user_id bigint, gender string, age int, occupation int, zip string"


def read_delimited(spark: SparkSession, path: str, schema: str = RATER_SCHEMA, sep: str = ":", encoding: str = "UTF-8") -> DataFrame:
    """Separator-delimited records with declared columns (raters by default).

    Short rows are padded with nulls, empty fields read as null, and a field that does not parse
    as its declared type reads as null while the rest of the row is kept. Text keeps its blanks.
    """
    return spark.read.csv(path, schema=schema, sep=sep, quote="", escape="", encoding=encoding, mode="PERMISSIVE")


def read_rating_groups(spark: SparkSession, path: str) -> DataFrame:
    """Lines ``(movie,{catalogue tuples},{rating tuples})`` as one row per rating: ``user_id, movie_id, rating, rated_at``.

    Only the bag at the end of a line is read, so brackets, commas and line breaks in titles change
    nothing. Empty fields are null, repeated tuples stay, and an empty bag gives no rows.
    """
    bag = F.regexp_extract("value", r"\},\{\(([-0-9,()]*)\)\}\)\z", 1)
    fields = F.transform(F.split(bag, r"\),\("), lambda t: F.split(t, ","))
    types = {"user_id": "bigint", "movie_id": "bigint", "rating": "int", "rated_at": "bigint"}
    ratings = F.transform(fields, lambda f: F.struct(*[F.get(f, F.lit(i)).try_cast(t).alias(c) for i, (c, t) in enumerate(types.items())]))
    return flatten_bag(read_lines(spark, path).where(bag != "").select(ratings.alias("ratings")), "ratings", list(types))


def read_dense_matrix(spark: SparkSession, path: str, width: int = 40) -> tuple[DataFrame, DataFrame]:
    """Space-separated ``id v1 ... v<width>`` rows as ``movie_id, features ARRAY<DOUBLE>``.

    A row is rejected unless it has a whole-integer id and exactly ``width`` numbers.
    """
    lines = read_lines(spark, path).select("value", F.split(F.col("value"), " ", -1).alias("f"))
    mid = whole_integer(F.get(F.col("f"), 0))
    vals = F.transform(F.slice(F.col("f"), 2, width + 1), lambda x: x.try_cast("double"))
    checked = lines.select("value", "f", mid.alias("movie_id"), vals.alias("features"))
    good = (F.size("f") == width + 1) & F.col("movie_id").isNotNull() & F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x))
    checked = checked.withColumn("ok", good)
    rows = checked.where("ok").select("movie_id", "features")
    rejects = checked.where(~F.col("ok")).select(
        F.col("value").alias("line"),
        F.when(F.size("f") != width + 1, F.lit("ragged")).otherwise(F.lit("not_a_number")).alias("reason"),
    )
    return rows, rejects


def labelled_schema(n_features: int = 9) -> str:
    feats = ", ".join(f"f{i} double" for i in range(1, n_features + 1))
    return f"sample_id bigint, {feats}, label int, _corrupt string"


def read_labelled(spark: SparkSession, path: str, n_features: int = 9) -> tuple[DataFrame, DataFrame]:
    """Numeric CSV ``id, f1..fn, label`` read with a declared numeric schema.

    A row is rejected when a field is empty or not a number of its type, or a measurement is
    negative.
    """
    raw = spark.read.csv(path, schema=labelled_schema(n_features), mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt")
    feats = [f"f{i}" for i in range(1, n_features + 1)]
    complete = F.col("_corrupt").isNull() & F.col("sample_id").isNotNull() & F.col("label").isNotNull()
    for c in feats:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    negative = F.lit(False)
    for c in feats:
        negative = negative | (F.col(c) < 0)
    reason = F.when(~complete, F.lit("not_a_number")).when(negative, F.lit("negative"))
    checked = raw.withColumn("reason", reason)
    rows = checked.where(F.col("reason").isNull()).select("sample_id", *feats, "label")
    line = F.coalesce(F.col("_corrupt"), F.concat_ws(",", *[F.col(c).cast("string") for c in ["sample_id", *feats, "label"]]))
    rejects = checked.where(F.col("reason").isNotNull()).select(line.alias("line"), "reason")
    return rows, rejects
