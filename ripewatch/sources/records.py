"""Append-only record tables with replace-by-key semantics.

The cycle's outputs (snapshot, quarantine, model registrations, status posts,
stream history) must be replaceable per run: rerunning run 7 replaces run 7's
records and adds nothing.  Instead of deleting earlier files, every write goes
to a fresh folder ``<table>/<key>=<value>/attempt=<n>`` and readers keep, per
key value, only the newest attempt.  Readers therefore see either the old or
the new records of a run, never both and never a half-written mix, and no record
is ever removed.

An attempt becomes visible only once committed: after its data write has
finished, an empty marker file ``<value>@<attempt>`` is created in the table's
``_commits`` folder (hidden, so table scans skip it).  Readers take the newest
committed attempt of each key from that folder's listing, so a write
interrupted at any point -- even in the middle of Spark's job commit -- is
never read, and older attempts are never scanned.  Markers go through the
Hadoop file system Spark writes with, so they cost no Spark job.
"""

from __future__ import annotations

import posixpath
import threading
import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ATTEMPT = "attempt"

_lock = threading.Lock()
_last = 0


def new_attempt() -> int:
    """A strictly increasing write-attempt number (nanoseconds since the epoch)."""
    global _last
    with _lock:
        _last = max(_last + 1, time.time_ns())
        return _last


def attempt_path(table: str, key: str, value: int | str, attempt: int) -> str:
    return posixpath.join(table.rstrip("/"), f"{key}={value}", f"{ATTEMPT}={attempt}")


COMMITS = "_commits"


def commits_path(table: str) -> str:
    return posixpath.join(table.rstrip("/"), COMMITS)


def _filesystem(spark: SparkSession, path: str):
    """Hadoop file system of ``path`` (the one Spark itself writes through) and the path object."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def write_records(df: DataFrame, table: str, key: str, value: int | str,
                  partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the records of ``key = value``, replacing earlier attempts.

    Returns the folder written.  Fails on write errors; nothing is deleted.
    The commit is an empty marker file named ``<value>@<attempt>`` created
    after the data write has finished.
    """
    if key in df.columns:
        raise ValueError(f"{key!r} is a column of the records; its folder name would hide it")
    spark = df.sparkSession
    # Above every committed attempt, also when this machine's clock is behind.
    attempt = max(new_attempt(), committed_attempts(spark, table).get(str(value), -1) + 1)
    path = attempt_path(table, key, value, attempt)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    fs, marker = _filesystem(spark, posixpath.join(commits_path(table), f"{value}@{attempt}"))
    if not fs.createNewFile(marker):
        raise OSError(f"could not commit {path}")
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, place = _filesystem(spark, path)
    return fs.exists(place)


@contextmanager
def passing_folder(spark: SparkSession, base: str, name: str) -> Iterator[str]:
    """A fresh folder under ``base`` for data that only one run needs; it is gone afterwards."""
    folder = scratch_folder(base, name)
    try:
        yield folder
    finally:
        fs, place = _filesystem(spark, folder)
        fs.delete(place, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    fs, folder = _filesystem(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


def committed_attempts(spark: SparkSession, table: str) -> dict[str, int]:
    """The newest committed attempt of every key value, from the commit markers."""
    newest: dict[str, int] = {}
    for name in folder_names(spark, commits_path(table)):
        value, _, attempt = name.rpartition("@")
        if value and attempt.isdigit():
            newest[value] = max(newest.get(value, -1), int(attempt))
    return newest


def committed_keys(spark: SparkSession, table: str) -> list[int]:
    """The committed run, batch or version numbers of a table, from its commit markers."""
    return sorted(map(int, committed_attempts(spark, table)))


def read_records(spark: SparkSession, table: str, key: str,
                 values: Iterable[int | str] | None = None) -> DataFrame:
    """Read a record table, keeping only the newest attempt of each key value.

    ``values`` names the keys to read (default: all).  The attempts are chosen
    from the commit markers, so other keys' folders and superseded attempts are
    never opened and no join is needed.
    """
    newest = committed_attempts(spark, table)
    wanted = sorted(newest) if values is None else [v for v in map(str, values) if v in newest]
    folders = [attempt_path(table, key, v, newest[v]) for v in wanted]
    if not folders:
        raise FileNotFoundError(f"no records in {table}")
    df = spark.read.option("basePath", table).parquet(*folders).drop(ATTEMPT)
    # Partition discovery reads small integer keys back as int; keys are bigint.
    return df.withColumn(key, F.col(key).cast("bigint")) if key in NUMERIC_KEYS else df


# Record-table keys that hold run and batch numbers.
NUMERIC_KEYS = frozenset({"run_id", "batch_id", "version"})


def scratch_folder(base: str, name: str) -> str:
    """A fresh, never-used folder under ``base`` for one run of job ``name``."""
    return posixpath.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")
