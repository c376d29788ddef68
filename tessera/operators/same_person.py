"""People who signed up more than once: members with one birth date and nearly the same name.

Names are compared through pieces of them. Where ``k`` characters may differ, one of ``k + 1`` pieces of
the shorter name is whole in the longer one, at most a few places off. So names that share a birth date and
a piece are joined and only these are compared, however many members share a birth date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import birth_date, java_trim
from tessera.operators.components import connected_components

#: One character in so many of the longer name may differ.
PER_ERROR = 5


def _between(low: Column, high: Column) -> Column:
    """The whole numbers from ``low`` to ``high``; none where ``high`` is smaller."""
    return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))


def _piece(errors: Column, size: Column, i: Column, shift: Column | int = 0) -> Column:
    """The key of piece ``i`` of ``errors + 1`` even pieces of a name of ``size`` characters, read ``shift`` places on."""
    start, end = F.floor(i * size / (errors + 1)).cast("int"), F.floor((i + 1) * size / (errors + 1)).cast("int")
    return F.xxhash64("born", errors, size, i, F.substring(F.col("name"), start + shift + 1, end - start))


def _own_pieces() -> Column:
    """Keys under which a name is found by names of its length or longer ones."""
    size = F.length("name")
    errors = _between(F.greatest(F.floor(size / PER_ERROR).cast("int"), F.lit(1)), F.floor(size / (PER_ERROR - 1)).cast("int"))
    return F.flatten(F.transform(errors, lambda k: F.transform(F.sequence(F.lit(0), k), lambda i: _piece(k, size, i))))


def _sought_pieces() -> Column:
    """Keys under which a name finds those of its length or shorter ones."""
    size = F.length("name")
    k = F.floor(size / PER_ERROR).cast("int")

    def of_piece(fewer: Column, i: Column) -> Column:
        # What is before the piece and what is after it can't differ by more than k characters together.
        shifts = F.sequence(-F.floor((k - fewer) / 2).cast("int"), F.floor((k + fewer) / 2).cast("int"))
        start = F.floor(i * (size - fewer) / (k + 1)).cast("int")
        return F.transform(F.filter(shifts, lambda s: start + s >= 0), lambda s: _piece(k, size - fewer, i, s))

    def of_size(fewer: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), k), lambda i: of_piece(fewer, i)))

    keys = F.flatten(F.transform(F.sequence(F.lit(0), k), of_size))
    return F.when(k > 0, F.array_distinct(keys)).otherwise(F.array().cast("array<bigint>"))


def same_people(profiles: DataFrame) -> DataFrame:
    """``user_id`` and ``person_id`` (the person's smallest id) of every member who matches another one.

    Two members match when a profile row of each has the same birth date and names, first and last in lower case, that
    differ by at most a fifth of the longer one's characters, inserted, deleted or replaced. Matches chain. Rows without an id, a
    first name, a last name or a real birth date match nothing. A name of n characters looks up about (n / 5)^3 keys.
    """
    first, last = java_trim("first_name"), java_trim("last_name")
    named = profiles.where((first != "") & (last != "")).select("user_id", birth_date("dob").alias("born"), F.lower(F.concat_ws(" ", first, last)).alias("name"))
    named = named.where("user_id is not null and born is not null")
    # Members with equal names are linked to the first of them, which stands for all when names are compared.
    names = named.groupBy("born", "name").agg(F.min("user_id").alias("owner"))
    equal = named.join(names, ["born", "name"]).where("user_id != owner").select(F.col("user_id").alias("a"), F.col("owner").alias("b"))
    own = names.select(F.explode(_own_pieces()).alias("piece"), "born", F.col("name").alias("shorter"), F.col("owner").alias("b"))
    sought = names.select(F.explode(_sought_pieces()).alias("piece"), F.col("born").alias("_born"), F.col("name").alias("longer"), F.col("owner").alias("a"))
    near = F.levenshtein("longer", "shorter") <= F.floor(F.length("longer") / PER_ERROR)
    similar = sought.join(own, "piece").where((F.col("born") == F.col("_born")) & (F.col("a") != F.col("b")) & near).select("a", "b")
    return connected_components(equal.unionByName(similar)).select(F.col("node").alias("user_id"), F.col("root").alias("person_id")).distinct()
