"""Readings each refresh run could not have seen: taken before the run, exported after it.

A run's cutoff is its first post in either log.  For a cutoff ``t`` the
missed readings are those with ``date <= t < ingested_at``.  With
``b = greatest(date, ingested_at)`` that set is ``{date <= t}`` minus
``{b <= t}`` (the second is contained in the first), so the count is the
difference of two cumulative counts, one per column, evaluated at every
cutoff.  No reading is paired with every run:

* readings are first counted per instant, so copies and bursts collapse;
* within an hour, a running sum over instants and cutoffs gives each cutoff its count;
* a running sum over one row per hour adds everything in earlier hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600


def _hour(c):
    return F.floor(F.unix_micros(c) / F.lit(HOUR * 1_000_000)).cast("bigint")


def run_cutoffs(model_log: DataFrame, status_log: DataFrame) -> DataFrame:
    """``run_id, cutoff``: the first post of every run in either log."""
    posts = (model_log.select("run_id", "posted_at")
             .unionByName(status_log.select("run_id", "posted_at")))
    return posts.groupBy("run_id").agg(F.min("posted_at").alias("cutoff"))


def _counts_at(values: DataFrame, kinds: list[str], runs: DataFrame) -> DataFrame:
    """``run_id, kind, n``: per run and kind, the number of values ``x <= cutoff``.

    ``values`` has ``kind`` (one of ``kinds``) and ``x`` (timestamp).
    """
    instants = values.groupBy("kind", "x").agg(F.count(F.lit(1)).alias("n")).select(
        "kind", "x", F.lit(0).alias("side"), "n", F.lit(None).cast("bigint").alias("run_id"))
    cutoffs = runs.select(F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"),
                          F.col("cutoff").alias("x"), F.lit(1).alias("side"),
                          F.lit(0).cast("bigint").alias("n"), "run_id")
    stacked = instants.unionByName(cutoffs).withColumn("h", _hour(F.col("x")))
    # Within the cutoff's hour: a running sum over instants and cutoffs, equal instants first.
    within = Window.partitionBy("kind", "h").orderBy("x", "side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = stacked.withColumn("inside", F.sum("n").over(within)).where("side = 1")
    # Earlier hours: a running sum over one row per hour.
    before = Window.partitionBy("kind").orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    hours = stacked.groupBy("kind", "h").agg(F.sum("n").alias("n")).select(
        "kind", "h", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return inside.join(hours, ["kind", "h"]).select(
        "run_id", "kind", (F.col("before") + F.col("inside")).alias("n"))


def late_readings(readings: DataFrame, model_log: DataFrame, status_log: DataFrame) -> DataFrame:
    """Per run: ``run_id, cutoff, taken_before, missed, missed_share``.

    ``taken_before`` counts raw readings with ``date <= cutoff``; ``missed``
    those among them exported after the cutoff.  Readings without a date are
    left out.
    """
    runs = run_cutoffs(model_log, status_log)
    # One scan yields both values of every dated reading.
    both = F.array(F.struct(F.lit("date").alias("kind"), F.col("date").alias("x")),
                   F.struct(F.lit("seen").alias("kind"),
                            F.greatest("date", "ingested_at").alias("x")))
    values = readings.where(F.col("date").isNotNull()).select(F.inline(both))
    counts = _counts_at(values, ["date", "seen"], runs)
    wide = counts.groupBy("run_id").agg(
        F.sum(F.when(F.col("kind") == "date", F.col("n"))).alias("taken_before"),
        F.sum(F.when(F.col("kind") == "seen", F.col("n"))).alias("seen"))
    return (runs.select("run_id", "cutoff").join(wide, "run_id", "left")
            .select("run_id", "cutoff",
                    F.coalesce("taken_before", F.lit(0)).cast("bigint").alias("taken_before"),
                    (F.coalesce("taken_before", F.lit(0)) - F.coalesce("seen", F.lit(0)))
                    .cast("bigint").alias("missed"))
            .withColumn("missed_share", F.try_divide(F.col("missed").cast("double"),
                                                      F.col("taken_before").cast("double"))))
