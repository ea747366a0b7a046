"""Choosing the one reading a cycle scores.

``orderBy(...).limit(1)`` plans as ``TakeOrderedAndProject``: each task keeps
its own best row and the driver merges one row per task, so no full sort or
shuffle of the data happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reading_order(newest: bool = False) -> list[Column]:
    """Oldest first with null dates first, or newest first with null dates last; then ``_id``."""
    if newest:
        return [F.col("date").desc_nulls_last(), F.col("_id").asc()]
    return [F.col("date").asc_nulls_first(), F.col("_id").asc()]


def pick_reading(df: DataFrame, newest: bool = False) -> DataFrame:
    """The oldest (default) or newest row; ties go to the smallest ``_id`` (code-point order)."""
    return df.orderBy(*reading_order(newest)).limit(1)


def newest_key() -> Column:
    """A struct whose minimum is the newest reading: dated rows first, latest date, then ``_id``."""
    return F.struct(F.col("date").isNull().alias("no_date"),
                    (-F.unix_micros(F.col("date"))).alias("neg_date"), F.col("_id"))


def earliest_key() -> Column:
    """A struct whose minimum is the oldest reading: null dates first, then date, then ``_id``.

    Lets the earliest reading ride along in a global aggregation that is
    computed anyway, instead of costing its own pass.
    """
    return F.struct(F.col("date").isNotNull().alias("has_date"), F.col("date"), F.col("_id"))


def pick_scaled(df: DataFrame, channels, newest: bool = False) -> DataFrame:
    """The oldest (or newest) row scaled over all rows, in one aggregation.

    The bounds and the chosen row come out of the same global aggregation
    (partial per task, one tiny merge); the row is then scaled from that one
    aggregated row.  No second pass, no sort, no driver round trip.  Empty input
    gives no row.
    """
    key = newest_key() if newest else earliest_key()
    row = F.min(F.struct(key.alias("k"), F.struct("_id", "date", *channels).alias("r")))
    aggs = [row.alias("_p")]
    for c in channels:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    one = df.agg(*aggs).where(F.col("_p").isNotNull())
    scaled = [F.try_divide(F.col(f"_p.r.{c}") - F.col(f"_lo_{c}"),
                           F.col(f"_hi_{c}") - F.col(f"_lo_{c}")).alias(c) for c in channels]
    return one.select(F.col("_p.r._id").alias("_id"), F.col("_p.r.date").alias("date"), *scaled)
