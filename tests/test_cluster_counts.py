"""Comparing cluster counts, with the silhouette worked out over all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ripewatch.functions.geometry import batch_nearest, nearest
from ripewatch.operators import cluster_counts as CC


def features_df(spark, points):
    return spark.createDataFrame([(f"r{i}", p) for i, p in enumerate(points)], "_id string, features array<double>")


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def all_pairs_silhouette(points, centres):
    own = [min(range(len(centres)), key=lambda k: (squared(p, centres[k]), k)) for p in points]
    if len(set(own)) < 2:
        return None
    total = 0.0
    for i, p in enumerate(points):
        means = {}
        for k in set(own):
            there = [squared(p, q) for j, q in enumerate(points) if own[j] == k and j != i]
            means[k] = sum(there) / len(there) if there else None
        a, b = means.pop(own[i]), min(v for k, v in means.items() if v is not None)
        total += 0 if a is None or a == b == 0 else (b - a) / max(a, b)
    return total / len(points)


def test_evaluation_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    points = [[rng.random() * 0.1 + c for _ in range(8)] for c in (0.0, 0.3, 0.9) for _ in range(60)]
    df = features_df(spark, [*points, [5.0] * 8])  # the last is far from all others
    fits = {}
    fit = CC._fits
    monkeypatch.setattr(CC, "_fits", lambda train, counts: fits.update(fit(train, counts)) or fits)
    got = {r.k: r for r in CC.compare_cluster_counts(df, seed=3).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6]
    parts = df.select("features", CC.held_out(F.col("_id"), 3).alias("test")).collect()
    for k, centres in fits.items():
        for test, rows, cost in ((False, got[k].train_rows, got[k].train_cost), (True, got[k].test_rows, got[k].test_cost)):
            part = [r.features for r in parts if r.test == test]
            assert rows == len(part)
            assert cost == pytest.approx(sum(min(squared(p, c) for c in centres) for p in part) / len(part))
        assert got[k].silhouette == pytest.approx(all_pairs_silhouette([r.features for r in parts if r.test], centres))
    assert got[3].silhouette > 0.9


def test_few_or_equal_rows(spark):
    assert CC.compare_cluster_counts(features_df(spark, [])).count() == 0
    same = CC.compare_cluster_counts(features_df(spark, [[0.5] * 8] * 40), counts=[2]).first()
    assert (same.train_cost, same.test_cost, same.silhouette) == (0.0, 0.0, None)


def test_batches_get_the_same_numbers_as_rows(spark):
    rng = random.Random(7)
    centres = [[rng.random() for _ in range(8)] for _ in range(4)]
    centres.append(centres[1])  # a tie for each row that is nearest to it
    points = [[rng.random() for _ in range(8)] for _ in range(200)]
    rows = features_df(spark, points).select(nearest([F.col("features")[i] for i in range(8)], centres).alias("n")).collect()
    distances, clusters = batch_nearest()([np.array(x) for x in zip(*points)], centres)
    assert [(r.n.sq_dist, r.n.cluster) for r in rows] == list(zip(distances.tolist(), clusters.tolist()))
    assert 1 in clusters and 4 not in clusters
