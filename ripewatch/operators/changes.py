"""Merging a change feed (inserts, updates, replacements, deletes) into documents.

Every document's fate is decided by its event with the greatest ``change_id``;
documents without events keep their snapshot version.  The merge is one
aggregation on ``_id`` over the union of snapshot rows (rank 0) and events
(rank 1), taking the greatest ``(rank, change_id)``: a single shuffle, map-side
partial aggregation, and no join.  Redelivered events share their
``change_id`` and are identical, so they collapse; reapplying the feed yields
the same table.  Deleted documents are kept as tombstones until the final
projection, so an old event arriving later cannot resurrect them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripewatch.sources.schemas import CHANNELS

DOCUMENT_COLUMNS: tuple[str, ...] = ("_id", "date", *CHANNELS, "device")
UPSERTS = ("insert", "update", "replace")


def as_versions(snapshot: DataFrame) -> DataFrame:
    """Snapshot documents as versions that any change event supersedes."""
    return snapshot.select(
        *DOCUMENT_COLUMNS, F.lit(0).alias("rank"), F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("deleted"))


def change_versions(changes: DataFrame) -> DataFrame:
    """Change events as versions; a delete is a tombstone.  Unknown ops are ignored."""
    return changes.where(F.col("op").isin(*UPSERTS, "delete")).select(
        *DOCUMENT_COLUMNS, F.lit(1).alias("rank"), "change_id",
        (F.col("op") == "delete").alias("deleted"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per ``_id`` the version with the greatest ``(rank, change_id)``, tombstones included.

    Equal ``change_id`` means a redelivered copy of the same event, so any
    of them may win; the remaining fields only make the choice deterministic.
    """
    order = F.struct("rank", "change_id", "deleted", *DOCUMENT_COLUMNS[1:])
    return (versions.groupBy("_id").agg(F.max(order).alias("_v"))
            .select("_id", *[F.col("_v")[c].alias(c)
                             for c in (*DOCUMENT_COLUMNS[1:], "rank", "change_id", "deleted")]))


def live_documents(latest: DataFrame) -> DataFrame:
    """Drop tombstones and bookkeeping columns."""
    return latest.where(~F.col("deleted")).select(*DOCUMENT_COLUMNS)


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The current documents: the snapshot with the change feed merged in."""
    return live_documents(latest_versions(as_versions(snapshot).unionByName(change_versions(changes))))


def raw_versions(readings: DataFrame) -> DataFrame:
    """Raw exported versions, ordered among themselves exactly as the snapshot orders them."""
    return readings.select(
        "_id", F.lit(0).alias("rank"), F.lit(None).cast("bigint").alias("change_id"),
        "ingested_at", "date", *CHANNELS, "device", "firmware", "note",
        F.lit(False).alias("deleted"))


def current_documents(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """The snapshot of the raw export with the change feed merged in, in one shuffle.

    Equal to ``apply_changes(snapshot_readings(readings), changes)``: the
    greatest ``(rank, change_id)`` wins, so any event beats every exported
    version, and among exported versions the snapshot's own order (latest
    ``ingested_at``, then the tie-break columns) decides.  Deduplicating and
    merging in the same aggregation saves a full shuffle of the snapshot.
    """
    events = change_versions(changes).select(
        "_id", "rank", "change_id", F.lit(None).cast("timestamp").alias("ingested_at"), "date",
        *CHANNELS, "device", F.lit(None).cast("string").alias("firmware"),
        F.lit(None).cast("string").alias("note"), "deleted")
    order = F.struct("rank", "change_id", "ingested_at", "date", *CHANNELS, "device", "firmware",
                     "note", "deleted")
    latest = (raw_versions(readings).unionByName(events).groupBy("_id")
              .agg(F.max(order).alias("_v")))
    return (latest.where(~F.col("_v.deleted"))
            .select("_id", *[F.col("_v")[c].alias(c) for c in DOCUMENT_COLUMNS[1:]]))
