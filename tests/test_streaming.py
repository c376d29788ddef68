"""Streaming jobs over a folder that receives rating files between runs."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tessera.streaming import ratings as st

DAY = 86400
T0 = 1_500_000_000 - 1_500_000_000 % DAY


def drop_file(folder, name, rows):
    cols = list(zip(*rows)) if rows else [[], [], [], []]
    table = pa.table(
        {
            "user_id": pa.array(cols[0], pa.int64()),
            "movie_id": pa.array(cols[1], pa.int64()),
            "rating": pa.array(cols[2], pa.int32()),
            "rated_at": pa.array(cols[3], pa.int64()),
        }
    )
    path = folder / f"{name}.parquet"
    pq.write_table(table, str(path))
    # The file source takes files in modification-time order; make the arrival order explicit.
    stamp = 1_700_000_000 + len(list(folder.iterdir())) * 10
    os.utime(path, (stamp, stamp))


BATCHES = [
    [(1, 1, 4, T0), (1, 1, 4, T0), (2, 1, 0, T0), (3, 2, None, T0)],
    [(4, 2, 5, None), (5, 2, 3, T0 + 10), (6, 3, 7, T0 + 20)],
    [(7, 1, 1, T0 + 30), (8, 3, 2, T0 + 40)],
]


def test_quarantine_survives_restarts(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    out, ckpt = str(tmp_path / "routed"), str(tmp_path / "ckpt")
    drop_file(src, "b0", BATCHES[0])
    drop_file(src, "b1", BATCHES[1])
    st.run_quarantine(spark, str(src), out, ckpt, max_files_per_trigger=1)
    st.run_quarantine(spark, str(src), out, ckpt, max_files_per_trigger=1)  # nothing new: no repeats
    drop_file(src, "b2", BATCHES[2])
    st.run_quarantine(spark, str(src), out, ckpt, max_files_per_trigger=1)
    clean = sorted(tuple(r) for r in st.clean(spark, out).collect())
    bad = sorted(tuple(r) for r in st.quarantined(spark, out).collect())
    all_rows = sorted(r for b in BATCHES for r in b)
    assert sorted(clean + [b[:4] for b in bad], key=str) == sorted(all_rows, key=str)
    assert sorted(b[4] for b in bad) == ["rated_at_null", "rating_null", "rating_out_of_range", "rating_out_of_range"]
    assert (1, 1, 4, T0) in clean and clean.count((1, 1, 4, T0)) == 2


def test_movie_averages_upsert_matches_batch(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    drop_file(src, "b0", BATCHES[0])
    st.run_movie_averages(spark, str(src), table, ckpt, max_files_per_trigger=1)
    drop_file(src, "b1", BATCHES[1])
    drop_file(src, "b2", BATCHES[2])
    st.run_movie_averages(spark, str(src), table, ckpt, max_files_per_trigger=1)
    got = {r.movie_id: (r.n_ratings, r.avg_rating) for r in st.movie_averages(spark, table).collect()}
    valid = [r for b in BATCHES for r in b if r[2] is not None and 1 <= r[2] <= 5]
    want = {}
    for _, m, s, _ in valid:
        n, t = want.get(m, (0, 0))
        want[m] = (n + 1, t + s)
    assert got == {m: (n, t / n) for m, (n, t) in want.items()}


def test_daily_counts_drop_late_rows(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    drop_file(src, "a", [(1, 1, 4, T0 + 10 * DAY), (2, 1, 4, T0 + 10 * DAY + 5), (3, 2, 4, T0 + 20 * DAY)])
    drop_file(src, "b", [(4, 2, 4, T0 + 21 * DAY)])
    # Arrives after the watermark (trailing the newest event by two days) has passed it.
    drop_file(src, "c", [(5, 1, 4, T0 + DAY)])
    drop_file(src, "d", [(6, 3, 4, T0 + 30 * DAY)])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        st.run_daily_counts(spark, str(src), out, ckpt, lateness="2 days", max_files_per_trigger=1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    got = sorted((r.day.toordinal(), r.movie_id, r.n_ratings) for r in spark.read.parquet(out).collect())
    d0 = datetime.datetime.fromtimestamp(T0, datetime.timezone.utc).date().toordinal()
    assert (d0 + 1, 1, 1) not in got
    assert (d0 + 10, 1, 2) in got and (d0 + 20, 2, 1) in got


def test_daily_counts_keep_their_state_on_disk(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    drop_file(src, "a", BATCHES[0])
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    st.run_daily_counts(spark, str(src), str(tmp_path / "counts"), str(tmp_path / "ckpt"))
    assert "RocksDBStateStoreProvider" in (tmp_path / "ckpt" / "offsets" / "0").read_text()
    assert spark.conf.get(name) == before


def test_empty_folder_gives_empty_tables(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    drop_file(src, "none", [])
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    st.run_movie_averages(spark, str(src), table, ckpt)
    assert st.movie_averages(spark, table).count() == 0


def test_long_running_query_picks_up_new_files(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    out, ckpt = str(tmp_path / "routed"), str(tmp_path / "ckpt")
    drop_file(src, "b0", BATCHES[0])
    q = st.start_quarantine(spark, str(src), out, ckpt, trigger_interval="1 second")
    try:
        q.processAllAvailable()
        drop_file(src, "b1", BATCHES[1])
        q.processAllAvailable()
    finally:
        q.stop()
    got = st.clean(spark, out).count() + st.quarantined(spark, out).count()
    assert got == len(BATCHES[0]) + len(BATCHES[1])
