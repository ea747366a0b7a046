"""Global column bounds of the training rows.

All minima, maxima and the row count come out of one aggregation (partial per
task, one tiny final merge), so the bounds cost a single scan of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripewatch.sources.schemas import CHANNELS, MODEL_FIELDS


def column_min(df: DataFrame, fields: Sequence[str] = MODEL_FIELDS) -> DataFrame:
    """One row: ``minVal_<field>`` = minimum of each field, nulls ignored."""
    return df.agg(*[F.min(c).alias(f"minVal_{c}") for c in fields])


def column_max(df: DataFrame, fields: Sequence[str] = MODEL_FIELDS) -> DataFrame:
    """One row: ``maxVal_<field>`` = maximum of each field, nulls ignored."""
    return df.agg(*[F.max(c).alias(f"maxVal_{c}") for c in fields])


class CannotFit(ValueError):
    """The training rows cannot be scaled and clustered (no rows, or a constant channel)."""


@dataclass(frozen=True)
class Bounds:
    """Per-channel minima and maxima of the training rows, and their count."""

    channels: tuple[str, ...]
    lower: tuple[float | None, ...]
    upper: tuple[float | None, ...]
    rows: int

    def constant(self) -> list[str]:
        """Channels whose range is zero (or unknown), which cannot be scaled."""
        return [c for c, lo, hi in zip(self.channels, self.lower, self.upper, strict=True)
                if lo is None or hi is None or hi - lo == 0]

    def check(self) -> None:
        """Raise when the rows cannot be scaled and clustered."""
        if self.rows == 0:
            raise CannotFit("no readings: no training rows remain after validation")
        bad = self.constant()
        if bad:
            raise CannotFit(f"constant channel(s) {', '.join(bad)}: range is zero, cannot scale")


def bounds_agg(channels: Sequence[str] = CHANNELS) -> list:
    """Aggregate expressions for the channel bounds and the row count."""
    exprs = []
    for c in channels:
        exprs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    return [*exprs, F.count(F.lit(1)).alias("rows")]


def bounds_from_row(row, channels: Sequence[str] = CHANNELS) -> Bounds:
    return Bounds(
        tuple(channels),
        tuple(row[f"lo_{c}"] for c in channels),
        tuple(row[f"hi_{c}"] for c in channels),
        int(row["rows"]),
    )


def collect_bounds(df: DataFrame, channels: Sequence[str] = CHANNELS) -> Bounds:
    """Compute the bounds in one pass and bring the one-row result to the driver."""
    return bounds_from_row(df.agg(*bounds_agg(channels)).first(), channels)


def channel_bounds(df: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """One row per channel: ``lo, hi, span = hi - lo, constant = span == 0, rows``.

    The aggregation yields one wide row; ``stack`` turns it into one row per
    channel without a second pass or a driver round trip.
    """
    parts = []
    for c in channels:
        parts += [F.lit(c), F.col(f"lo_{c}"), F.col(f"hi_{c}")]
    wide = df.agg(*bounds_agg(channels))
    tall = wide.select(
        F.stack(F.lit(len(channels)), *parts).alias("channel", "lo", "hi"), "rows")
    span = F.col("hi") - F.col("lo")
    return tall.select(
        "channel", "lo", "hi", span.alias("span"), (span == 0).alias("constant"),
        F.col("rows").cast("bigint").alias("rows"))
