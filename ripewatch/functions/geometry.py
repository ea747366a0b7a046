"""Scaling and distance expressions over literal parameters.

Model parameters (bounds, centres) are a handful of doubles, so they enter the
plan as literals: Catalyst folds them and whole-stage codegen compiles the
arithmetic into the scan's stage.  Expressions over the centres of many fits
would outgrow what the JVM compiles; ``batch_nearest`` serves those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def minmax(value: Column, lo: float | None, hi: float | None) -> Column:
    """``(value - lo) / (hi - lo)``; null when the range is zero or unknown."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    return F.try_divide(value - F.lit(float(lo)), F.lit(float(hi) - float(lo)))


def squared_distance(values: Sequence[Column], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from the point ``values`` to a literal centre."""
    total = None
    for v, c in zip(values, centre, strict=True):
        d = v - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total


def nearest(values: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    """Struct ``(sq_dist, cluster)`` of the nearest centre; ties go to the lower index.

    ``least`` over ``(distance, index)`` structs compares distances first and
    indexes second, which is exactly the tie rule.  Null when any value is null.
    """
    if not centres:
        return F.lit(None).cast("struct<sq_dist:double,cluster:int>")
    cands = [
        F.struct(squared_distance(values, c).alias("sq_dist"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)
    ]
    best = cands[0] if len(cands) == 1 else F.least(*cands)
    any_null = F.lit(False)
    for v in values:
        any_null = any_null | v.isNull()
    return F.when(~any_null, best)


def batch_nearest():
    """``nearest`` for whole batches: a function of columns and centres, to be used inside tasks.

    It takes one numpy array per channel and gives the arrays ``(sq_dist, cluster)``, the same
    numbers as ``nearest``, as it adds in the same order.
    """
    def assign(columns, centres):
        import numpy as np

        best, cluster = None, np.zeros(len(columns[0]), dtype="int64")
        for i, centre in enumerate(centres):
            total = 0.0
            for x, c in zip(columns, centre):
                d = x - c
                total = total + d * d
            if best is None:
                best = total
            else:
                cluster[total < best] = i
                best = np.minimum(best, total)
        return best, cluster
    return assign
