"""Write-once attempt folders: finished attempts are found, unfinished ones ignored."""

import os

from tessera.session import complete_children, is_complete, latest_attempt, run_dir, shared_dir, write_once


def test_write_once_and_resume(spark, tmp_path):
    base = str(tmp_path / "state")
    assert latest_attempt(spark, base, "users") is None
    first = write_once(spark.range(3), base, "users")
    assert first.count() == 3
    # An interrupted attempt: a folder without the success marker.
    os.makedirs(os.path.join(base, "users-unfinished"))
    done = complete_children(spark, base, "users-")
    assert len(done) == 1 and is_complete(spark, os.path.join(base, done[0]))
    assert latest_attempt(spark, base, "users").count() == 3
    write_once(spark.range(5), base, "users")
    assert len(complete_children(spark, base, "users-")) == 2


def test_run_dirs_are_unique_and_below_the_shared_folder(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark).rstrip("/"))
