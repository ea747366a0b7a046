"""Collection snapshot, validation and the training rows.

The raw export holds several versions of some documents (re-exports and
corrections).  The snapshot keeps one row per ``_id``: the version with the
greatest ``ingested_at``; among differing versions exported at the same time
the greatest by ``date``, the channels in order, ``device``, ``firmware`` and
``note`` (null lowest, NaN highest -- Spark's own ordering of structs and
doubles).

It is a single hash-partitioned aggregation on ``_id`` taking ``max`` of the
ordering struct, with a map-side partial aggregation, so each document's
versions meet in one task and no sort of the whole table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripewatch.functions.validity import all_valid, first_fault
from ripewatch.sources.schemas import CHANNELS

# Tie-break order after ingested_at, as it appears in the export.
TIE_BREAK: tuple[str, ...] = ("date", *CHANNELS, "device", "firmware", "note")
SNAPSHOT_COLUMNS: tuple[str, ...] = (
    "_id", "date", *CHANNELS, "device", "ingested_at", "firmware", "note")


def snapshot_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct ``_id``: the latest exported version of each document."""
    order = F.struct("ingested_at", *TIE_BREAK)
    return (
        readings.groupBy("_id")
        .agg(F.max(order).alias("_v"))
        .select("_id", *[F.col("_v")[c].alias(c) for c in SNAPSHOT_COLUMNS[1:]])
    )


def validate_readings(readings: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Rows with an invalid channel, with ``reason`` = first failing channel and fault.

    One output row per rejected input row; repeated input rows repeat.
    """
    return (
        readings.select("_id", "date", "ingested_at", first_fault(channels).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def clean_readings(snapshot: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Training rows: snapshot documents whose channels are all non-null and finite."""
    return snapshot.where(all_valid(channels)).select("_id", "date", *channels)


def quarantine(snapshot: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Snapshot documents left out of training, with the reason."""
    carried = [c for c in ("_id", "date", "ingested_at", "device") if c in snapshot.columns]
    return (
        snapshot.select(*carried, first_fault(channels).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def quarantine_summary(readings: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Per rejection reason: rejected raw rows and distinct documents among them.

    ``reason`` is ``<channel>:<fault>`` for the first failing channel.  A
    single aggregation; the distinct count is an exact ``count_distinct``.
    """
    rejected = validate_readings(readings, channels)
    return (rejected.groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_id").alias("documents"))
            .select("reason", F.col("rows").cast("bigint"), F.col("documents").cast("bigint")))


def device_key() -> Column:
    """The box id as reported, trimmed and lower-cased (exports vary in case and spacing)."""
    return F.lower(F.trim(F.col("device")))


def device_health(readings: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Per sensor box: raw readings, distinct documents, rejected readings and time range.

    Box ids are normalized (trimmed, lower case); readings without a box form
    one group with a null ``device``.  One aggregation with a map-side partial
    step, so a box holding a large share of all readings costs one row per task
    in the shuffle; the distinct count is exact.
    """
    rejected = F.when(first_fault(channels).isNotNull(), F.lit(1))
    return (readings.groupBy(device_key().alias("device"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("_id").alias("documents"),
                 F.count(rejected).alias("rejected"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .select("device", *[F.col(c).cast("bigint") for c in ("readings", "documents", "rejected")],
                    "first_date", "last_date", "last_ingested_at"))
