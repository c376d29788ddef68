"""Readers of the raw text formats on small hand-written files with odd lines."""

import datetime

import pytest
from pyspark.sql import functions as F

from tessera.plans import ingest
from tessera.sources import formats
from tessera.sources.tables import load


def write(tmp_path, name, text, encoding="utf-8"):
    folder = tmp_path / name
    folder.mkdir()
    (folder / "part-0.txt").write_bytes(text.encode(encoding))
    return str(folder)


def test_adjacency(spark, tmp_path):
    # Made-up lists: a bare tab, a missing tab, junk tokens, a second tab, a bad id.
    text = "1\t2,3,4\n2\t\n3\n4\t 5, 5,,x,4,-1\textra\nabc\t1,2\n5\t7,\n"
    rows, rejects = formats.read_adjacency(spark, write(tmp_path, "adj", text))
    got = {r.user_id: (r.friends, r.n_rejected) for r in rows.collect()}
    assert got == {1: ([2, 3, 4], 0), 2: ([], 0), 3: ([], 0), 4: ([-1, 5], 1), 5: ([7], 0)}
    assert [r.line for r in rejects.collect()] == ["abc\t1,2"]
    out = ingest.ingest_friend_lists(spark, write(tmp_path, "adj2", text), str(tmp_path / "out"))
    assert out.count() == 5
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 1


def test_profiles(spark, tmp_path):
    # Made-up profiles: a comma inside a street, an empty city, a blank-padded city, a bad date.
    text = (
        "1,Ada,Lee,12 Elm Road,Easton,Ohio,43001,US,ada1,1/15/1990\n"
        "2,Bo,Kim,4 Oak, Apt 2,Weston,Iowa,50001,US,bo2,2/2/1980\n"
        "3,Cé,Wu,9 Pine,, Lima ,Ohio,45801,,cw3,2/30/1961\n"
    )
    rows, rejects = formats.read_profiles(spark, write(tmp_path, "p", text))
    got = {r.user_id: r for r in rows.collect()}
    assert set(got) == {1}
    assert got[1].birth_date == datetime.date(1990, 1, 15) and got[1].street == "12 Elm Road"
    assert [r.reason for r in rejects.collect()] == ["field_count", "field_count"]
    text2 = "3,Cé,Wu,9 Pine, Lima ,Ohio,45801,,cw3,2/30/1961,\n4,Dee,Ray,1 Ash, Lima ,Ohio,45801,,dr4,3/7/1985\n"
    rows2, rej2 = formats.read_profiles(spark, write(tmp_path, "p2", text2))
    r4 = rows2.collect()
    assert len(r4) == 1 and r4[0].city == " Lima " and r4[0].country is None and r4[0].birth_date == datetime.date(1985, 3, 7)
    assert rej2.count() == 1


def test_ratings(spark, tmp_path):
    text = "1::2::4::1000000000\n1::2::4::1000000000\n1::3::6::5\n1::3::::5\n2::x::3::1\n1::2::3\n"
    rows, rejects = formats.read_ratings(spark, write(tmp_path, "r", text))
    got = [tuple(r) for r in rows.collect()]
    ts = datetime.datetime.fromtimestamp(1000000000)
    assert got == [(1, 2, 4, 1000000000, ts), (1, 2, 4, 1000000000, ts)]
    assert sorted(r.reason for r in rejects.collect()) == ["field_count", "not_integer", "not_integer", "rating_out_of_range"]


def test_rating_filters_do_not_parse_again(spark, tmp_path):
    rows, _ = formats.read_ratings(spark, write(tmp_path, "r", "1::2::4::1000000000\n"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]


def test_strict_ingest_stops_at_a_bad_line(spark, tmp_path):
    # Made-up records, the second with a word for a number.
    good, bad = write(tmp_path, "good", "1::2::4::5\n"), write(tmp_path, "bad", "1::2::4::5\n1::2::four::5\n")
    assert ingest.ingest_ratings(spark, good, str(tmp_path / "a"), strict=True).count() == 1
    with pytest.raises(ValueError, match="not_integer.*four"):
        ingest.ingest_ratings(spark, bad, str(tmp_path / "b"), strict=True)
    assert not (tmp_path / "b" / "clean").exists()


def test_movies_keep_colons_and_commas_in_any_encoding(spark, tmp_path):
    text = "1::Harbor, The (1994)::Drama\n2::Part: One (1990)::\n3::Odd :: Title (1991)::War\n4::Café (1995)::Comedy|War\nx::Bad (1990)::War\n"
    for py_enc, spark_enc in (("utf-8", "UTF-8"), ("latin-1", "ISO-8859-1")):
        rows, rejects = formats.read_items(spark, write(tmp_path, f"m-{py_enc}", text, py_enc), encoding=spark_enc)
        got = {r.movie_id: (r.title, r.genres) for r in rows.collect()}
        assert got == {1: ("Harbor, The (1994)", "Drama"), 2: ("Part: One (1990)", None), 4: ("Café (1995)", "Comedy|War")}
        assert sorted(r.reason for r in rejects.collect()) == ["bad_id", "field_count"]


def test_movies_that_split_in_two_ways_are_rejected(spark, tmp_path):
    # Made-up lines with colons next to the separators.
    text = "1::Title:::Drama\n2:::Lead::War\n3::Title: ::War\n4::Title::Drama::\n5::::War\n6::Title::a:b\n7:::::War\n8::Title\n"
    rows, rejects = formats.read_items(spark, write(tmp_path, "colons", text))
    assert {tuple(r) for r in rows.collect()} == {(2, ":Lead", "War"), (3, "Title: ", "War"), (5, "", "War"), (6, "Title", "a:b")}
    assert {r.line[0] for r in rejects.collect()} == set("1478")


def test_raters_pad_short_rows(spark, tmp_path):
    text = "1:F:24:12:01234\n2: M:xx:3: 12345\n3:f\n4::::\n"
    got = {r.user_id: tuple(r) for r in formats.read_delimited(spark, write(tmp_path, "ra", text)).collect()}
    assert got[1] == (1, "F", 24, 12, "01234")
    assert got[2] == (2, " M", None, 3, " 12345")
    assert got[3] == (3, "f", None, None, None)
    assert got[4] == (4, None, None, None, None)


def test_rating_groups_are_flattened(spark, tmp_path):
    # Made-up groups: a title with brackets and a line break, repeated and empty tuples, an empty bag.
    text = "(1,{(1,Odd },{(9)}) \nTitle,War)},{(7,1,4,50),(7,1,4,50),(8,1,,)})\n(2,{(2,Plain,)},{})\n(,{},{(,,9,-5)})\n"
    out = ingest.ingest_rating_groups(spark, write(tmp_path, "g", text), str(tmp_path / "out"))
    assert out.columns == ["user_id", "movie_id", "rating", "rated_at"]
    assert sorted(map(tuple, out.collect()), key=str) == [(7, 1, 4, 50), (7, 1, 4, 50), (8, 1, None, None), (None, None, 9, -5)]


def test_dense_vectors(spark, tmp_path):
    text = "1 1.0 2.0 3.0\n2 1.0 NA 3.0\n3 1.0 2.0\n4\n5 0 0 1e-3\n"
    rows, rejects = formats.read_dense_matrix(spark, write(tmp_path, "v", text), width=3)
    assert {r.movie_id: r.features for r in rows.collect()} == {1: [1.0, 2.0, 3.0], 5: [0.0, 0.0, 0.001]}
    assert sorted(r.reason for r in rejects.collect()) == ["not_a_number", "ragged", "ragged"]


def test_labelled_rows(spark, tmp_path):
    text = "1,1.5,2,3,4,5,6,7,8,9,1\n2,1.5,,3,4,5,6,7,8,9,1\n3,x,2,3,4,5,6,7,8,9,1\n4,1,2,3,4,5,6,7,8,9,1.0\n5,1,-2,3,4,5,6,7,8,9,2\n"
    rows, rejects = formats.read_labelled(spark, write(tmp_path, "s", text))
    assert [r.sample_id for r in rows.collect()] == [1]
    assert sorted(r.reason for r in rejects.collect()) == ["negative", "not_a_number", "not_a_number", "not_a_number"]
    assert rows.select(F.col("label")).first().label == 1


def test_spread_tables_have_partitions_of_bounded_size(spark, tmp_path):
    spark.range(400_000).coalesce(1).write.parquet(f"{tmp_path}/lists.parquet")
    assert load(spark, str(tmp_path), "lists", spread=True).rdd.getNumPartitions() == 20
