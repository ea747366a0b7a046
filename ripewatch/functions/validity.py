"""Validity of channel values.

A channel value is invalid when it is null, NaN, +infinity or -infinity.
Negative values and the sensor's saturation value 65535 are valid readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ripewatch.sources.schemas import CHANNELS

_INF = float("inf")


def channel_fault(name: str) -> Column:
    """``'<name>:null' | '<name>:nan' | '<name>:infinite'`` or null when the value is valid."""
    c = F.col(name)
    return (
        F.when(c.isNull(), F.lit(f"{name}:null"))
        .when(F.isnan(c), F.lit(f"{name}:nan"))
        .when(c.isin(_INF, -_INF), F.lit(f"{name}:infinite"))
    )


def first_fault(channels: Sequence[str] = CHANNELS) -> Column:
    """The first failing channel, in channel order, with its fault; null when all are valid."""
    return F.coalesce(*[channel_fault(c) for c in channels])


def all_valid(channels: Sequence[str] = CHANNELS) -> Column:
    """True when every channel is non-null and finite."""
    cond = F.lit(True)
    for name in channels:
        c = F.col(name)
        cond = cond & c.isNotNull() & ~F.isnan(c) & ~c.isin(_INF, -_INF)
    return cond
