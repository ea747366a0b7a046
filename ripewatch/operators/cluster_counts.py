"""How well different numbers of clusters suit the readings, measured on held-out rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripewatch.functions.geometry import batch_nearest
from ripewatch.operators.kmeans import SEED, fitted_centres
from ripewatch.sources.schemas import CHANNELS

COUNTS = range(2, 7)
TEST_SHARE = 0.3
EVALUATION = "k int, train_rows bigint, test_rows bigint, train_cost double, test_cost double, silhouette double"

Centres = Sequence[Sequence[float]]


def held_out(key: Column, seed: int, share: float = TEST_SHARE) -> Column:
    """Whether a row is in the test part: by a hash of its key, so a repeated pass agrees."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))


def _fits(train: DataFrame, counts: Iterable[int]) -> dict[int, Centres]:
    """The centres of each fit; MLlib needs at least as many rows as clusters."""
    rows = train.select(array_to_vector("features").alias("features"))
    return {k: fitted_centres(rows, k) for k in counts}


def _cluster_sums(fits: dict[int, Centres]):
    """Per task and cluster of each fit: its training or test rows, summed up.

    ``n`` rows, their squared distances to the centre (``cost``), the sum of their squares (``q``)
    and of each channel (``s0``, ``s1``, ...).
    """
    assign, channels = batch_nearest(), len(CHANNELS)

    def run(batches):
        import numpy as np
        import pandas as pd

        sums = {k: np.zeros((channels + 3, 2 * len(centres))) for k, centres in fits.items()}
        for rows in batches:
            x = [rows[f"x{i}"].to_numpy() for i in range(channels)]
            test, squares = rows["test"].to_numpy().astype("int64"), sum(c * c for c in x)
            for k, centres in fits.items():
                distance, cluster = assign(x, centres)
                part = 2 * cluster + test
                for i, values in enumerate((None, distance, squares, *x)):
                    sums[k][i] += np.bincount(part, values, 2 * len(centres))
        for k, found in sums.items():
            parts = np.arange(found.shape[1])
            yield pd.DataFrame({"k": k, "cluster": parts // 2, "test": parts % 2 == 1, "n": found[0].astype("int64"),
                                "cost": found[1], "q": found[2], **{f"s{i}": found[i + 3] for i in range(channels)}})
    return run


def _silhouette_sums(fits: dict[int, Centres], clusters: dict[int, dict[int, tuple]]):
    """Per task: the sum of the test rows' silhouettes for each fit.

    ``clusters`` has each cluster's number of test rows, sum of squares and sums.  The mean squared
    distance from x to n points is |x|^2 - 2 x.S/n + Q/n, with S the points' sum and Q the sum of
    their squares, so no pair of rows is ever formed.
    """
    assign, channels = batch_nearest(), len(CHANNELS)

    def run(batches):
        import numpy as np
        import pandas as pd

        sums = dict.fromkeys(clusters, 0.0)
        for rows in batches:
            x = [rows[f"x{i}"].to_numpy() for i in range(channels)]
            squares = sum(c * c for c in x)
            for k, known in clusters.items():
                own = assign(x, fits[k])[1]
                a, b = np.zeros(len(own)), np.full(len(own), np.inf)
                for cluster, (n, q, *s) in known.items():
                    # Rounding can take a sum of squares just below zero.
                    total = np.maximum(n * squares - 2 * sum(c * v for c, v in zip(x, s)) + q, 0.0)
                    mine = own == cluster
                    a[mine] = total[mine] / (n - 1) if n > 1 else np.inf
                    b[~mine] = np.minimum(b[~mine], total[~mine] / n)
                most = np.maximum(a, b)
                counted = (most > 0) & (a < np.inf)  # the others are alone in their cluster, or between equal ones
                sums[k] += float(((b - a)[counted] / most[counted]).sum())
        yield pd.DataFrame({"k": list(sums), "total": list(sums.values())})
    return run


def compare_cluster_counts(features: DataFrame, counts: Iterable[int] = COUNTS, seed: int = SEED) -> DataFrame:
    """Fit each number of clusters on 70 % of the rows and evaluate it on all.

    ``features`` has ``_id`` and the array ``features`` of the scaled channels, and is read for
    each fit and twice more.  One row per count: ``train_rows, test_rows``; ``train_cost`` and
    ``test_cost``, the mean squared distance to the nearest centre; and ``silhouette`` of the test
    rows with squared distances: 0 for a row alone in its cluster or between equal ones, null if
    they share one cluster.  Fewer training rows than two fit nothing: there are no rows then.
    """
    parts = features.select("features", held_out(F.col("_id"), seed).alias("test"))
    train = parts.where("not test")
    if len(train.limit(2).collect()) < 2:
        return features.sparkSession.createDataFrame([], EVALUATION)
    fits = dict(_fits(train, counts))
    rows = parts.select("test", *(F.col("features")[i].alias(f"x{i}") for i in range(len(CHANNELS))))
    names = ("n", "cost", "q", *(f"s{i}" for i in range(len(CHANNELS))))
    schema = "k int, cluster int, test boolean, n bigint, " + ", ".join(f"{name} double" for name in names[1:])
    # A row per cluster and part of each fit is all that leaves the tasks.
    found = rows.mapInPandas(_cluster_sums(fits), schema).groupBy("k", "cluster", "test").agg(
        *(F.sum(name).alias(name) for name in names)).where("n > 0").collect()
    clusters = {k: {r.cluster: (r.n, *r[5:]) for r in found if r.k == k and r.test} for k in fits}
    several = {k: known for k, known in clusters.items() if len(known) > 1}
    totals = {r.k: r.total for r in rows.where("test").mapInPandas(_silhouette_sums(fits, several), "k int, total double")
              .groupBy("k").agg(F.sum("total").alias("total")).collect()} if several else {}
    out = []
    for k in fits:
        (train_rows, train_cost), (test_rows, test_cost) = (
            (sum(r.n for r in part), sum(r.cost for r in part))
            for part in ([r for r in found if r.k == k and r.test == test] for test in (False, True)))
        out.append((k, train_rows, test_rows, train_cost / train_rows, test_cost / test_rows if test_rows else None,
                    totals[k] / test_rows if k in totals else None))
    return features.sparkSession.createDataFrame(out, EVALUATION)
