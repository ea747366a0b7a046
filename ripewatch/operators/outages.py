"""When each sensor box fell silent and came back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripewatch.operators.snapshot import device_key

GAP = dt.timedelta(hours=24)

# A box whose clock was reset dates its readings to this day.
RESET_DAY = dt.date(2000, 1, 1)
_DAY_SECONDS = 86_400


def _micros(time: Column) -> Column:
    return F.unix_micros(time)


def sensor_outages(snapshot: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """``box, last_seen, back_at, readings``: each silence of a box of more than ``gap``.

    ``readings`` counts the box's documents since its silence before.  A box that is silent at the
    time of the newest export has one more row, with a null ``back_at``.  Documents without a date
    or box, or dated to the day of a reset clock, are left out; whether channels are valid doesn't
    matter.  ``snapshot`` is read twice.

    Documents are first reduced to one row per box and stretch of the length of ``gap``, within
    which no silence fits, so that a box with many readings is no burden to a single task.
    """
    length = gap // dt.timedelta(microseconds=1)
    latest = snapshot.agg(F.max(_micros(F.col("ingested_at")))).first()[0]
    reset = F.floor(F.unix_seconds("date") / _DAY_SECONDS) == (RESET_DAY - dt.date(1970, 1, 1)).days
    dated = snapshot.withColumn("box", device_key()).where((F.length("box") > 0) & ~reset)
    stretch = F.expr(f"unix_micros(date) div {length} - if(unix_micros(date) % {length} < 0, 1, 0)")
    stretches = dated.groupBy("box", stretch.alias("stretch")).agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.count("*").alias("n"))
    order = Window.partitionBy("box").orderBy("stretch")
    known = stretches.select("box", F.col("last").alias("last_seen"), F.lead("first").over(order).alias("back_at"),
                             F.sum("n").over(order).alias("so_far"))
    silent = F.coalesce(_micros(F.col("back_at")), F.lit(latest)) - _micros(F.col("last_seen")) > length
    before = F.lag("so_far", 1, 0).over(Window.partitionBy("box").orderBy("last_seen"))
    return known.where(silent).select("box", "last_seen", "back_at", (F.col("so_far") - before).alias("readings"))
