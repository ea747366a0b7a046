"""What past refresh cycles saw: their training rows, the reading their status was about, its cluster.

A version of a document is in effect from its export to that of the next version.  No document is
paired with every run: counts and minima up to a time are put together from those within its hour
and those of the hours before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripewatch.functions.validity import all_valid
from ripewatch.operators.centre_shift import _by_name
from ripewatch.operators.lateness import _counts_at, _hour
from ripewatch.operators.pick import earliest_key
from ripewatch.operators.snapshot import TIE_BREAK
from ripewatch.sources.schemas import CHANNELS

_DAY_MICROS = 86_400_000_000


def version_spans(readings: DataFrame) -> DataFrame:
    """The valid versions of documents with ``since`` and ``until``, null for those still in effect."""
    versions = readings.groupBy("_id", "ingested_at").agg(F.max(F.struct(*TIE_BREAK)).alias("v"))
    following = F.lead("ingested_at").over(Window.partitionBy("_id").orderBy("ingested_at"))
    return versions.select("_id", F.col("ingested_at").alias("since"), following.alias("until"), "v.*").where(
        all_valid()).select("since", "until", F.struct(
            earliest_key().alias("key"), F.array(*CHANNELS).alias("x")).alias("reading"))


def _least_at(values: DataFrame, times: DataFrame) -> DataFrame:
    """``times`` with ``least``, the smallest ``reading`` of ``values`` with ``since`` up to ``time``."""
    none = F.lit(None)
    stacked = values.select(F.col("since").alias("time"), F.lit(0).alias("side"), "reading", none.alias("row")).union(
        times.select("time", F.lit(1), none, F.struct(*times.columns))).withColumn("h", _hour(F.col("time")))
    within = Window.partitionBy("h").orderBy("time", "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = stacked.withColumn("inside", F.min("reading").over(within)).where("side = 1")
    # One row per hour.
    before = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    hours = stacked.groupBy("h").agg(F.min("reading").alias("m")).select("h", F.min("m").over(before).alias("before"))
    return inside.join(hours, "h").select("row.*", F.least("inside", "before").alias("least"))


def earliest_readings(spans: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, reading``: the earliest reading in effect at each run's ``time``."""
    lasting = spans.where("until is null")
    found = _least_at(lasting, runs)
    # A version that was replaced later matters only if it was earlier than all lasting ones.
    passing = spans.where("until is not null").select(F.col("since").alias("time"), "until", "reading")
    early = _least_at(lasting, passing).where("least is null or reading < least")

    def day(time: str) -> Column:
        return F.floor(F.unix_micros(time) / _DAY_MICROS)
    last = runs.agg(F.max("time").alias("last"))
    spread = early.join(F.broadcast(last), F.col("time") <= F.col("last")).select(
        "time", "until", "reading", F.explode(F.sequence(day("time"), F.least(day("until"), day("last")))).alias("day"))
    met = runs.select("run_id", F.col("time").alias("at"), day("time").alias("day")).join(spread, "day").where(
        "time <= at and at < until").groupBy("run_id").agg(F.min("reading").alias("passing"))
    return found.join(met, "run_id", "left").select("run_id", F.least("least", "passing").alias("reading"))


def replay_statuses(readings: DataFrame, model_history: DataFrame, history_centres: DataFrame) -> DataFrame:
    """``run_id, training_rows, _id, date, cluster`` for each past run.

    ``training_rows`` counts the valid documents as they were when the run read the collection;
    ``_id`` and ``date`` are those of the earliest, which the run's status was about, and
    ``cluster`` is its nearest centre of the run's own model.  That is null if the model has no
    centres or can't scale a channel.
    """
    models = model_history.dropDuplicates(["run_id"])
    spans = version_spans(readings)
    runs = models.select("run_id", F.col("snapshot_at").alias("time"))
    ends = F.array(F.struct(F.lit("since").alias("kind"), F.col("since").alias("x")),
                   F.struct(F.lit("until").alias("kind"), F.col("until").alias("x")))
    counts = _counts_at(spans.select(F.inline(ends)).where("x is not null"), ["since", "until"],
                        runs.withColumnRenamed("time", "cutoff")).groupBy("run_id").agg(
        F.sum(F.when(F.col("kind") == "since", F.col("n")).otherwise(-F.col("n"))).alias("training_rows"))
    centres = history_centres.dropDuplicates(["run_id", "centre_index"]).join(
        models.select("run_id", "channels"), "run_id").groupBy("run_id").agg(
        F.array_sort(F.collect_list(_by_name(F.col("centre"), F.col("channels")))).alias("centres"))
    both = models.select("run_id", _by_name(F.col("lower"), F.col("channels")).alias("lower"),
                         _by_name(F.col("upper"), F.col("channels")).alias("upper")).join(
        counts, "run_id", "left").join(earliest_readings(spans, runs), "run_id", "left").join(centres, "run_id", "left")
    span = F.zip_with("upper", "lower", lambda hi, lo: hi - lo)
    scaled = F.zip_with(F.zip_with("reading.x", "lower", lambda x, lo: x - lo), span, lambda x, s: F.try_divide(x, s))
    distances = F.transform("centres", lambda c: F.aggregate(
        F.zip_with(c, scaled, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d))
    nearest = F.array_position(distances, F.array_min(distances)).cast("int") - 1
    return both.select("run_id", F.coalesce("training_rows", F.lit(0)).cast("bigint").alias("training_rows"),
                       F.col("reading.key._id").alias("_id"), F.col("reading.key.date").alias("date"),
                       F.when((F.size("centres") > 0) & ~F.exists(span, lambda s: s == 0), nearest).alias("cluster"))
