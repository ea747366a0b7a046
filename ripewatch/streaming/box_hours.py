"""Tables per sensor box and hour that stay right when readings arrive late or are corrected.

A document may arrive again with other values, another date or another box.  So the stream keeps,
in Spark's state store, each document's latest version and every box and hour it has ever been in.
A micro-batch then knows which hours it touches: those that a changed document enters and those
that it leaves.  Their documents are appended to a log, and only the touched hours are worked out
anew from it.  Readers take each hour's latest result, so the tables equal those of a batch job
over all readings, however the input is split and ordered.

A replayed batch replaces its own records.  No reading is ever too late, so there is no watermark.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripewatch.functions.validity import all_valid
from ripewatch.operators.archive import ArchivedModel, score_readings
from ripewatch.operators.snapshot import TIE_BREAK, device_key
from ripewatch.sources.records import committed_keys, read_records, write_records
from ripewatch.sources.schemas import CHANNELS

BATCH = "batch_id"
PLACE = ("box", "hour")
LEVELS = "box string, hour timestamp, channel string, readings bigint, mean double, lo double, hi double"
ALERTS = "box string, _id string, date timestamp, from_cluster int, to_cluster int"


class HourTable:
    """Locations of one such table; its folder is tied to one checkpoint."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.documents, self.results, self.touched, self.checkpoint = (
            posixpath.join(root, name) for name in ("documents", "results", "touched", "checkpoint"))


def utc_hour(time: Column) -> Column:
    """The start of the UTC hour of ``time``, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def place() -> Column:
    """The box and hour of a reading; null if it has no date or names no box."""
    box = device_key()
    return F.when((F.length(box) > 0) & F.col("date").isNotNull(),
                  F.struct(box.alias("box"), utc_hour(F.col("date")).alias("hour")))


def latest_versions(readings: DataFrame) -> DataFrame:
    """``_id``, ``latest`` (the newest exported version) and ``places``, all it has been in.

    On a stream, the rows of a micro-batch are the documents that it changes or repeats.
    """
    return readings.groupBy("_id").agg(F.max(F.struct("ingested_at", *TIE_BREAK)).alias("latest"),
                                       F.collect_set(place()).alias("places"))


def _entries(changed: DataFrame) -> DataFrame:
    """One row per document and place: its values if it is there now, else null."""
    rows = changed.select("_id", "latest.*", "places")
    value = F.when(all_valid(), F.struct("date", *CHANNELS))
    return rows.select("_id", value.alias("value"), place().alias("now"), F.explode("places").alias("p")).select(
        "_id", "p.*", F.when(F.col("now") == F.col("p"), F.col("value")).alias("value"),
        F.floor(F.unix_seconds("p.hour") / 86400).cast("int").alias("day"))


def update_hours(table: HourTable, summarize: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """The function that stores a micro-batch of changed documents and renews the hours it touches.

    ``summarize`` takes the documents now in those hours (``box, hour, _id, date`` and the
    channels) and returns rows with ``box`` and ``hour``.
    """
    def process(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        written = write_records(_entries(changed), table.documents, BATCH, batch_id, partition_by=("day",))
        batch = spark.read.schema("box string, hour timestamp, day int").parquet(written)
        days = [day for day, in batch.select("day").distinct().collect()]
        if not days:
            return
        touched = batch.select(*PLACE).distinct()
        # Only the folders of the touched days are opened.
        known = read_records(spark, table.documents, BATCH, range(batch_id + 1)).where(F.col("day").isin(days))
        now = known.join(touched, [*PLACE], "left_semi").groupBy(*PLACE, "_id").agg(
            F.max_by("value", BATCH).alias("value")).where("value is not null")
        write_records(summarize(now.select(*PLACE, "_id", "value.*")), table.results, BATCH, batch_id)
        # Readers go by this table, so the results count only once they are complete.
        write_records(touched, table.touched, BATCH, batch_id)
    return process


def current_results(spark: SparkSession, table: HourTable) -> DataFrame | None:
    """The rows of each hour's latest result; None before the first batch."""
    batches = committed_keys(spark, table.touched)
    if not batches:
        return None
    newest = read_records(spark, table.touched, BATCH).groupBy(*PLACE).agg(F.max(BATCH).alias(BATCH))
    return read_records(spark, table.results, BATCH, batches).join(newest, [*PLACE, BATCH], "left_semi").drop(BATCH)


def _start(stream: DataFrame, table: HourTable, summarize: Callable[[DataFrame], DataFrame], available_now: bool,
           processing_time: str):
    writer = latest_versions(stream).writeStream.outputMode("update").option(
        "checkpointLocation", table.checkpoint).foreachBatch(update_hours(table, summarize))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()


# ---- hourly levels -------------------------------------------------------------------------

def hourly_levels(documents: DataFrame) -> DataFrame:
    """Per box and hour the number of readings, and each channel's mean and range, side by side."""
    return documents.groupBy(*PLACE).agg(F.count("*").alias("readings"), *(
        F.struct(F.avg(c).alias("mean"), F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in CHANNELS))


def start_levels(stream: DataFrame, table: HourTable, available_now: bool = True,
                 processing_time: str = "10 minutes"):
    """Keep hourly gas levels per box up to date with a stream of readings."""
    return _start(stream, table, hourly_levels, available_now, processing_time)


def read_levels(spark: SparkSession, table: HourTable) -> DataFrame:
    """The hourly levels: one row per box, hour and channel; hours without readings are absent."""
    rows = current_results(spark, table)
    if rows is None:
        return spark.createDataFrame([], LEVELS)
    channels = F.explode(F.array(*(F.struct(F.lit(c).alias("channel"), F.col(c).alias("v")) for c in CHANNELS)))
    return rows.select(*PLACE, "readings", channels.alias("c")).select(
        *PLACE, "c.channel", "readings", "c.v.mean", "c.v.lo", "c.v.hi")


# ---- alerts --------------------------------------------------------------------------------

def cluster_changes(documents: DataFrame, model: ArchivedModel) -> DataFrame:
    """Per box and hour the readings whose cluster differs from that of the reading before.

    The hour's first reading is always there, with a null ``from_cluster`` and the cluster of
    the hour's last reading, by which the hours can be linked.
    """
    scored = score_readings(documents, model, keep=(*PLACE, "_id", "date")).where("cluster is not null")
    order = Window.partitionBy(*PLACE).orderBy("date", "_id")
    last = F.last("cluster").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = F.lag("cluster").over(order)
    rows = scored.select(*PLACE, "_id", "date", before.alias("from_cluster"), F.col("cluster").alias("to_cluster"),
                         F.when(before.isNull(), last).alias("last_cluster"))
    return rows.where("from_cluster is null or from_cluster != to_cluster")


def start_alerts(stream: DataFrame, table: HourTable, model: ArchivedModel, available_now: bool = True,
                 processing_time: str = "1 minute"):
    """Keep alerts for boxes whose readings move to another cluster of ``model``."""
    return _start(stream, table, lambda documents: cluster_changes(documents, model), available_now, processing_time)


def read_alerts(spark: SparkSession, table: HourTable) -> DataFrame:
    """One row per reading whose cluster differs from that of the box's reading before it.

    Only one row per box and hour is sorted to link the hours of a box.
    """
    rows = current_results(spark, table)
    if rows is None:
        return spark.createDataFrame([], ALERTS)
    columns = ["box", "_id", "date", "from_cluster", "to_cluster"]
    before = F.lag("last_cluster").over(Window.partitionBy("box").orderBy("hour"))
    firsts = rows.where("from_cluster is null").withColumn("from_cluster", before)
    return rows.where("from_cluster is not null").select(*columns).union(
        firsts.where("from_cluster != to_cluster").select(*columns))
