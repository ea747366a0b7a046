"""Scaling bounds that single extreme sensor values can't set."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripewatch.sources.schemas import CHANNELS

LOW, HIGH = 0.01, 0.99

# Size of the quantile sketches: their ranks are then off by less than 0.5 % of the readings.
SKETCH_SIZE = 2048


def robust_bounds(clean: DataFrame) -> DataFrame:
    """``day, channel, readings, lo, hi``: 1 % and 99 % quantiles of all readings up to each UTC day.

    There is a row for each day that has readings; rows without a date are left out.  Each day is
    reduced to one sketch per channel, and the sketches are merged from day to day, so the
    readings are scanned once however long the history is.  Up to a few thousand readings the
    quantiles are exact.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("date") / 86_400).cast("int"))
    daily = clean.where("date is not null").groupBy(day.alias("day")).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in CHANNELS))
    rows = daily.select("day", "n", F.explode(F.array(*(
        F.struct(F.lit(c).alias("channel"), F.col(c).alias("sketch")) for c in CHANNELS))).alias("c")).select("day", "n", "c.*")
    so_far = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = rows.select("day", "channel", F.sum("n").over(so_far).alias("readings"),
                         F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(so_far).alias("sketch"))
    return merged.select("day", "channel", "readings", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in (("lo", LOW), ("hi", HIGH))))
