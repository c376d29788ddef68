"""Column functions on hand-made values, including odd ones."""

from pyspark.sql import functions as F

from tessera.functions import (
    age_fraction,
    age_years,
    birth_date,
    birth_date_problem,
    enumerate_list,
    half_up_text,
    id_set,
    java_trim,
    rejected_tokens,
    split_fields,
)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_enumerate_list(spark):
    cases = {
        "A": "1) A ",
        "A|B": "1) A & 2) B ",
        "A|B|C": "1) A, 2) B & 3) C ",
        "A||B": "1) A, 2)  & 3) B ",
        " A|B| ": "1) A & 2) B ",
        "": "1)  ",
        "|": None,
        "||": None,
        None: None,
        "\tA|B\n": "1) A & 2) B ",
        "a | b": "1) a  & 2)  b ",
    }
    got = dict(one_col(spark, list(cases)).select("v", enumerate_list("v").alias("e")).collect())
    assert got == cases


def test_split_fields_drops_trailing_empties(spark):
    rows = one_col(spark, ["a,b,,", "", ",,", "a,,b", None]).select(split_fields("v", ",").alias("f")).collect()
    assert [r.f for r in rows] == [["a", "b"], [""], [], ["a", "", "b"], None]


def test_java_trim_strips_control_characters(spark):
    rows = one_col(spark, ["\t x \n", "\x01y\x1f", "  "]).select(java_trim("v").alias("t")).collect()
    assert [r.t for r in rows] == ["x", "y", ""]


def test_id_set_and_rejects(spark):
    # Deliberately corrupted friend lists, made up for the test.
    df = spark.createDataFrame(
        [(3, " 1, 2,,x,3,3,-4, 99999999999999999999,+5, 7 "), (4, ""), (5, None), (6, ",,")],
        "user_id bigint, friends string",
    )
    rows = df.select("user_id", id_set("friends", "user_id").alias("s"), rejected_tokens("friends").alias("n")).collect()
    got = {r.user_id: (r.s, r.n) for r in rows}
    assert got[3] == ([-4, 1, 2, 7], 3)
    assert got[4] == ([], 0)
    assert got[5] == ([], 0)
    assert got[6] == ([], 0)


def test_birth_dates(spark):
    cases = {
        "3/7/1985": ("1985-03-07", None),
        "03/07/1985": ("1985-03-07", None),
        "2/29/2000": ("2000-02-29", None),
        "2/29/1900": (None, "impossible"),
        "2/30/1961": (None, "impossible"),
        "14/3/1970": (None, "impossible"),
        "0/1/1970": (None, "impossible"),
        "1/0/1970": (None, "impossible"),
        "1985-03-07": (None, "malformed"),
        "3/7/85": (None, "malformed"),
        " 3/7/1985": (None, "malformed"),
        "": (None, "missing"),
        "   ": (None, "missing"),
        None: (None, "missing"),
    }
    df = one_col(spark, list(cases)).select(
        "v", F.date_format(birth_date("v"), "yyyy-MM-dd").alias("d"), birth_date_problem("v").alias("p")
    )
    got = {r.v: (r.d, r.p) for r in df.collect()}
    assert got == cases


def test_ages_as_of_march_2016(spark):
    df = one_col(spark, ["1/15/1990", "12/1/1980"]).select(birth_date("v").alias("b"))
    rows = df.select(age_years("b").alias("y"), age_fraction("b").alias("f")).collect()
    assert [(r.y, round(r.f, 9)) for r in rows] == [(26, round(26 + 2 / 12, 9)), (36, round(36 - 9 / 12, 9))]


def test_half_up_text_is_exact(spark):
    df = spark.createDataFrame([(8025, 200), (-8025, 200), (1, 3), (2, 3), (88, 3), (0, 5), (1, 0)], "s long, n long")
    got = [r.t for r in df.select(half_up_text("s", "n").alias("t")).collect()]
    assert got == ["40.13", "-40.13", "0.33", "0.67", "29.33", "0.00", None]
