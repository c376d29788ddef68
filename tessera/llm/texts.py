"""Column expressions over text shared by the corpus operators.

A word is a maximal run of characters other than space and the ASCII controls tab to carriage
return. Null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words as bigint, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def chars_outside(text: Column, characters: str) -> Column:
    """Code points of ``text`` that are not in ``characters``, as bigint."""
    return F.length(F.translate(text, characters, "")).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """``text`` with the letters A to Z in lower case and all else as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def small_batches(spark: SparkSession) -> None:
    """Let the session send rows to Python in batches of at most 4 MB; 10,000 long texts at once fill a worker's memory.

    Both sides of the transfer keep the memory that their largest batch took.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
