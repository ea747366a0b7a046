"""Min-max scaling and feature assembly.

Bounds are computed once (``collect_bounds``) and enter the projection as
literals, so scaling is a pure per-row projection fused into the scan's
codegen stage -- no join with the bounds and no second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripewatch.functions.geometry import minmax
from ripewatch.operators.bounds import Bounds, collect_bounds
from ripewatch.sources.schemas import CHANNELS


def scaled_columns(bounds: Bounds, prefix: str = "") -> list[Column]:
    """Scaled channel expressions ``(v - lo) / (hi - lo)`` bound by name, null on zero range."""
    return [
        minmax(F.col(c), lo, hi).alias(prefix + c)
        for c, lo, hi in zip(bounds.channels, bounds.lower, bounds.upper, strict=True)
    ]


def minmax_scale(df: DataFrame, bounds: Bounds | None = None,
                 channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Replace each channel by its scaled value under its own name; keep ``_id`` and ``date``.

    With no ``bounds`` given they are taken from ``df`` itself.  Values outside
    the bounds are not clipped.
    """
    bounds = bounds if bounds is not None else collect_bounds(df, channels)
    return df.select("_id", "date", *scaled_columns(bounds))


def features_column(channels: Sequence[str] = CHANNELS) -> Column:
    """Array of the channel columns in order; null (never a null element) if any is null."""
    any_null = F.lit(False)
    for c in channels:
        any_null = any_null | F.col(c).isNull()
    return F.when(~any_null, F.array(*[F.col(c) for c in channels]))


def assemble_features(scaled: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """``_id`` and ``features``: the scaled channels packed into one ordered array."""
    return scaled.select("_id", features_column(channels).alias("features"))


def select_features(assembled: DataFrame) -> DataFrame:
    """The k-means input: ``features`` alone, repeated arrays kept."""
    return assembled.select("features")
