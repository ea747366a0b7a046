"""Record tables: newest committed attempt per key, nothing deleted, interrupted writes unseen."""

import os

import pytest

from ripewatch.sources import records
from ripewatch.sources.records import attempt_path, new_attempt, read_records, write_records


def test_newest_committed_attempt_wins(spark, scratch):
    table = scratch + "/t"
    write_records(spark.createDataFrame([(1,)], "v long"), table, "run_id", 1)
    write_records(spark.createDataFrame([(2,)], "v long"), table, "run_id", 2)
    write_records(spark.createDataFrame([(3,), (4,)], "v long"), table, "run_id", 1)   # rerun of 1
    got = sorted((r["run_id"], r["v"]) for r in read_records(spark, table, "run_id").collect())
    assert got == [(1, 3), (1, 4), (2, 2)]
    # The replaced attempt is still on disk: nothing is deleted.
    assert len(os.listdir(os.path.join(table, "run_id=1"))) == 2


def test_interrupted_write_is_never_read(spark, scratch):
    table = scratch + "/t"
    write_records(spark.createDataFrame([(1,)], "v long"), table, "run_id", 5)
    # Simulate a writer that died after writing data but before committing it.
    spark.createDataFrame([(99,)], "v long").write.parquet(
        attempt_path(table, "run_id", 5, new_attempt()))
    assert [r["v"] for r in read_records(spark, table, "run_id").collect()] == [1]


def test_rerun_on_a_slower_clock_replaces(spark, scratch, monkeypatch):
    table = scratch + "/t"
    write_records(spark.createDataFrame([(1,)], "v long"), table, "run_id", 5)
    monkeypatch.setattr(records, "new_attempt", lambda: 17)
    write_records(spark.createDataFrame([(2,)], "v long"), table, "run_id", 5)
    assert [r["v"] for r in read_records(spark, table, "run_id").collect()] == [2]


def test_key_may_not_hide_a_column(spark, scratch):
    with pytest.raises(ValueError, match="run_id"):
        write_records(spark.createDataFrame([(1,)], "run_id long"), scratch + "/t", "run_id", 5)
