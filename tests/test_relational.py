"""Generic building blocks: cogroup, bag flattening, positions, tuple export, SQL functions."""

import random

from tessera.functions import enumerate_list
from tessera.functions.sql import register_sql_functions
from tessera.sources.export import tuple_lines


def test_tuple_lines_follow_the_schema(spark):
    df = spark.createDataFrame(
        [(1, "a,b", [(1, None)], [3, 4]), (2, None, [], [])],
        "k bigint, t string, bag array<struct<x:int,y:string>>, xs array<int>",
    )
    got = sorted(r.line for r in tuple_lines(df).collect())
    assert got == ["(1,a,b,{(1,)},{(3),(4)})", "(2,,{},{})"]


def test_enumerate_list_in_sql(spark):
    register_sql_functions(spark)
    cases = ["A", "A|B", "A|B|C", "A||B", " A|B| ", "", "|", None]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    df.createOrReplaceTempView("genre_texts")
    got = [r.e for r in spark.sql("SELECT enumerate_list(s) AS e FROM genre_texts").collect()]
    assert got == [r.e for r in df.select(enumerate_list("s").alias("e")).collect()]
    assert got[:4] == ["1) A ", "1) A & 2) B ", "1) A, 2) B & 3) C ", "1) A, 2)  & 3) B "]
