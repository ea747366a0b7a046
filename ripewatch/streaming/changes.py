"""Applying the change feed as a stream, merge-on-read.

The document table is a *base* (versions with their last applied
``change_id``, tombstones included) plus a *change log*: every micro-batch
appends its events reduced to the latest one per ``_id`` (one small write per
batch, keyed by batch id so a replayed batch replaces its own entry).  Reading
the table folds the log into the base with the same single-shuffle merge the
batch job uses, so the largest ``change_id`` per ``_id`` wins whatever the batch
split or arrival order, and a delete remembered as a tombstone blocks older
events that arrive later.  ``compact`` folds the log into a new base so reads
stay proportional to the table, not to its history.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ripewatch.operators.changes import (
    as_versions,
    change_versions,
    latest_versions,
    live_documents,
)
from ripewatch.sources.records import committed_keys, read_records, write_records

VERSION = "version"


class DocumentTable:
    """Locations of one merge-on-read document table."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def base(self) -> str:
        return posixpath.join(self.root, "base")

    @property
    def log(self) -> str:
        return posixpath.join(self.root, "changes")

    @property
    def checkpoint(self) -> str:
        return posixpath.join(self.root, "checkpoint")


def create(table: DocumentTable, snapshot: DataFrame) -> None:
    """Start the table from a snapshot of the collection (base version -1: before any batch)."""
    write_records(as_versions(snapshot), table.base, VERSION, -1)


def store_changes(batch: DataFrame, table: DocumentTable, batch_id: int) -> None:
    """Append one micro-batch of events, reduced to the latest per ``_id``."""
    write_records(latest_versions(change_versions(batch)), table.log, "batch_id", int(batch_id))


def _latest(spark: SparkSession, table: DocumentTable, through_batch: int | None = None) -> DataFrame:
    """The newest base with the changes logged after it merged in, up to ``through_batch`` if given."""
    version = committed_keys(spark, table.base)[-1]
    base = read_records(spark, table.base, VERSION, [version]).drop(VERSION)
    later = [b for b in committed_keys(spark, table.log)
             if b > version and (through_batch is None or b <= through_batch)]
    if not later:
        return base
    log = read_records(spark, table.log, "batch_id", later).drop("batch_id")
    return latest_versions(base.unionByName(log))


def read_current(spark: SparkSession, table: DocumentTable, with_tombstones: bool = False) -> DataFrame:
    """The current documents: base plus every logged change after it."""
    latest = _latest(spark, table)
    return latest if with_tombstones else live_documents(latest)


def compact(spark: SparkSession, table: DocumentTable, through_batch: int) -> None:
    """Fold the log up to ``through_batch`` into a new base version (tombstones kept)."""
    write_records(_latest(spark, table, through_batch), table.base, VERSION, int(through_batch))


def start_change_stream(stream: DataFrame, table: DocumentTable, available_now: bool = True,
                        processing_time: str = "1 minute", process=None):
    """Start merging the change stream into ``table``."""
    writer = (stream.writeStream.option("checkpointLocation", table.checkpoint)
              .foreachBatch(process or (lambda df, bid: store_changes(df, table, bid))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()
