"""The command-line runner."""

from tessera.__main__ import jobs, main


def test_list_and_run(spark, sf001, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "recommend_friends " in listed and "als_factors " in listed
    assert {"lowest_rated_audience", "genre_listing", "streaming_movie_averages"} <= set(jobs())
    out = str(tmp_path / "demo")
    assert main(["raters_in_demographic", "--data", sf001, "--out", out, "--set", "gender='M'", "--set", "age_lo=18"]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["user_id"] and written.count() > 0


def test_ingest_from_the_command_line(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    # Made-up rating records, one of them out of range.
    (raw / "part-0.txt").write_text("1::2::4::1000000000\n1::3::9::5\n")
    out = str(tmp_path / "ingested")
    assert main(["ingest_ratings", "--data", str(raw), "--out", out]) == 0
    assert spark.read.parquet(f"{out}/clean").count() == 1
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
