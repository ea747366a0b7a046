"""Whether the clusters are real groups: how far fits on random resamples agree."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripewatch.functions.geometry import batch_nearest
from ripewatch.operators.kmeans import SEED, K, fitted_centres
from ripewatch.sources.schemas import CHANNELS

RESAMPLES = 20

# Chances that a row is drawn at most 0, 1, 2, ... times when as many rows are drawn as there are.
_AT_MOST = [math.exp(-1) * sum(1 / math.factorial(i) for i in range(n + 1)) for n in range(15)]


def _chance(key: Column, resample: int, seed: int) -> Column:
    """A number from 0 to 1 for each row and resample, the same in each pass."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(resample), F.lit(seed)), 11) / F.lit(2.0 ** 53)


def times_drawn(chance: Column) -> Column:
    """How often a resample draws the row of that chance: Poisson-distributed with mean 1."""
    return sum(((chance >= p).cast("int") for p in _AT_MOST[1:]), (chance >= _AT_MOST[0]).cast("int"))


def adjusted_rand(cells: dict[tuple[int, int], int]) -> float:
    """Agreement of two groupings from the number of rows in each pair of groups; 1 if both are one group."""
    def pairs(counts) -> float:
        return sum(n * (n - 1) / 2 for n in counts)

    sides = [{}, {}]
    for cell, n in cells.items():
        for side, group in zip(sides, cell):
            side[group] = side.get(group, 0) + n
    one, two, every = pairs(sides[0].values()), pairs(sides[1].values()), pairs([sum(cells.values())])
    chance = one * two / every if every else 0.0
    most = (one + two) / 2
    return 1.0 if most == chance else (pairs(cells.values()) - chance) / (most - chance)


def _counted(centres, fits):
    """Per task: each resample's draws, and its rows per pair of clusters of the two fits."""
    assign, k, channels, at_most = batch_nearest(), K, len(CHANNELS), _AT_MOST

    def run(batches):
        import numpy as np
        import pandas as pd

        drawn, cells = np.zeros(len(fits), dtype="int64"), np.zeros((len(fits), k * k), dtype="int64")
        for rows in batches:
            x = [rows[f"x{i}"].to_numpy() for i in range(channels)]
            base = assign(x, centres)[1] * k
            for i, fit in enumerate(fits):
                cells[i] += np.bincount(base + assign(x, fit)[1], minlength=k * k)
                drawn[i] += np.searchsorted(at_most, rows[f"chance{i}"].to_numpy(), side="right").sum()
        yield pd.DataFrame({"resample": range(len(fits)), "drawn": drawn, "n00": cells[:, 0], "n01": cells[:, 1],
                            "n10": cells[:, 2], "n11": cells[:, 3]})
    return run


def cluster_stability(features: DataFrame, centres: tuple[tuple[float, ...], ...], resamples: int = RESAMPLES,
                      seed: int = SEED) -> DataFrame:
    """``resample, drawn, n00, n01, n10, n11, agreement`` for each refit on a random resample.

    ``features`` has ``_id`` and the array ``features``; ``centres`` are those of the fit on all
    rows.  Rows aren't copied: each fit weighs them by how often its resample draws them.  All
    fits then assign all rows in one pass, and only their counts per pair of clusters leave it.
    """
    fits = []
    for number in range(resamples):
        # The chance is a column of its own, so that a row's key isn't hashed for each comparison.
        drawn = features.select("features", _chance(F.col("_id"), number, seed).alias("chance")).where(
            F.col("chance") >= _AT_MOST[0]).select(array_to_vector("features").alias("features"),
                                                   times_drawn(F.col("chance")).cast("double").alias("weight"))
        fits.append(fitted_centres(drawn, weight="weight"))
    rows = features.select(*(F.col("features")[i].alias(f"x{i}") for i in range(len(CHANNELS))),
                           *(_chance(F.col("_id"), i, seed).alias(f"chance{i}") for i in range(resamples)))
    names = ("drawn", "n00", "n01", "n10", "n11")
    counts = rows.mapInPandas(_counted(centres, fits), "resample int, " + ", ".join(f"{n} bigint" for n in names)).groupBy(
        "resample").agg(*(F.sum(n).alias(n) for n in names)).orderBy("resample").collect()
    return features.sparkSession.createDataFrame(
        [(*r, adjusted_rand({(0, 0): r.n00, (0, 1): r.n01, (1, 0): r.n10, (1, 1): r.n11})) for r in counts],
        "resample int, drawn bigint, n00 bigint, n01 bigint, n10 bigint, n11 bigint, agreement double")
