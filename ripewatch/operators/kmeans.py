"""Two-cluster k-means over scaled channels, with MLlib doing the fitting.

The fitted object is an MLlib ``PipelineModel``: a ``SQLTransformer`` holding
the training bounds as literals, a ``VectorAssembler`` and the ``KMeansModel``.
It therefore scales raw readings itself, so a saved and reloaded model scores
new readings exactly as the fitted one did.

Clusters are reported by *canonical* number: the rank of a centre among the
final centres sorted lexicographically by coordinates.  MLlib's own
``prediction`` index depends on initialization order; the canonical number
does not.  Distances and cost are computed by column expressions over literal
centres (``functions.geometry``) -- one scan, fused into codegen, and an exact
separate pass over the final centres rather than the cost the fit tracked
while iterating.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripewatch.functions.geometry import nearest
from ripewatch.functions.validity import all_valid
from ripewatch.operators.bounds import Bounds
from ripewatch.operators.pick import earliest_key
from ripewatch.operators.scale import scaled_columns

# Fit settings of the freshness model: two clusters, seed 1, at most 20
# iterations, tolerance 1e-4, k-means|| initialization with 2 steps.
K = 2
SEED = 1
MAX_ITER = 20
TOL = 1e-4
INIT_STEPS = 2
INIT_MODE = "k-means||"

SCALED_PREFIX = "scaled_"


@dataclass(frozen=True)
class FittedModel:
    """A fitted pipeline with its bounds and canonically ordered centres."""

    pipeline: PipelineModel
    bounds: Bounds
    centres: tuple[tuple[float, ...], ...]

    @property
    def kmeans(self) -> KMeansModel:
        return self.pipeline.stages[-1]

    @property
    def uid(self) -> str:
        """The k-means model's uid, the identity recorded in the models table."""
        return self.kmeans.uid


def _double_literal(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def scaling_statement(bounds: Bounds, prefix: str = SCALED_PREFIX) -> str:
    """SQL that appends the scaled channels, with the bounds as exact double literals."""
    cols = []
    for c, lo, hi in zip(bounds.channels, bounds.lower, bounds.upper, strict=True):
        lo, hi = _double_literal(lo), _double_literal(hi)
        cols.append(f"try_divide(`{c}` - {lo}, {hi} - {lo}) AS `{prefix}{c}`")
    return f"SELECT *, {', '.join(cols)} FROM __THIS__"


def scaling_bounds(statement: str) -> Bounds:
    """The bounds held in a statement that ``scaling_statement`` made; their row count is unknown."""
    number = r"CAST\('([^']+)' AS DOUBLE\)"
    found = re.findall(rf"try_divide\(`([^`]+)` - {number}, {number} - {number}\)", statement)
    channels, lower, upper, _ = zip(*found)
    return Bounds(channels, tuple(map(float, lower)), tuple(map(float, upper)), -1)


def canonical(centres: Sequence[Sequence[float]]) -> tuple[tuple[float, ...], ...]:
    """Centres sorted lexicographically by coordinates; the index is the canonical cluster."""
    return tuple(sorted(tuple(float(v) for v in c) for c in centres))


def fit_kmeans(clean: DataFrame, bounds: Bounds, k: int = K, seed: int = SEED,
               max_iter: int = MAX_ITER, tol: float = TOL,
               init_steps: int = INIT_STEPS) -> FittedModel:
    """Fit the scaling + k-means pipeline on the training rows.

    Raises when there are no rows or a channel is constant (it cannot be
    scaled), naming the cause.  MLlib persists the feature vectors it iterates
    over for the duration of the fit.
    """
    bounds.check()
    scaled = [SCALED_PREFIX + c for c in bounds.channels]
    stages = [
        SQLTransformer(statement=scaling_statement(bounds)),
        VectorAssembler(inputCols=scaled, outputCol="features", handleInvalid="keep"),
        KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initSteps=init_steps,
               initMode=INIT_MODE, featuresCol="features", predictionCol="prediction"),
    ]
    pipeline = Pipeline(stages=stages).fit(clean)
    centres = canonical(c.tolist() for c in pipeline.stages[-1].clusterCenters())
    return FittedModel(pipeline, bounds, centres)


def fitted_centres(rows: DataFrame, k: int = K, weight: str | None = None) -> tuple[tuple[float, ...], ...]:
    """Canonical centres of a fit with the model's settings to the vectors ``features``.

    ``weight`` names a column of row weights.  The rows have few channels, so MLlib is told to
    compare them one by one; it would otherwise read all rows once more to find that out.
    """
    means = KMeans(k=k, seed=SEED, maxIter=MAX_ITER, tol=TOL, initSteps=INIT_STEPS, initMode=INIT_MODE, solver="row")
    fitted = (means if weight is None else means.setWeightCol(weight)).fit(rows)
    return canonical(c.tolist() for c in fitted.clusterCenters())


def nearest_centre(model: FittedModel) -> Column:
    """Struct ``(sq_dist, cluster)`` for a raw reading, scaled with the model's own bounds.

    Null when a channel is null, NaN or infinite.
    """
    return F.when(all_valid(model.bounds.channels),
                  nearest(scaled_columns(model.bounds), model.centres))


def centre_rows(spark: SparkSession, model: FittedModel) -> DataFrame:
    """The model's centres as ``cluster, channel, centre`` rows, canonical order."""
    rows = [(i, ch, float(v)) for i, c in enumerate(model.centres)
            for ch, v in zip(model.bounds.channels, c, strict=True)]
    schema = T.StructType([T.StructField("cluster", T.IntegerType()),
                           T.StructField("channel", T.StringType()),
                           T.StructField("centre", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def predict(df: DataFrame, model: FittedModel) -> DataFrame:
    """``_id, cluster, sq_dist`` for every raw reading, nearest centre by Euclidean distance."""
    return (df.select("_id", nearest_centre(model).alias("_n"))
            .select("_id", F.col("_n.cluster").alias("cluster"),
                    F.col("_n.sq_dist").alias("sq_dist")))


def cost(df: DataFrame, model: FittedModel) -> DataFrame:
    """One row ``rows, wssse``: the within-set sum of squared errors over all rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.sum(nearest_centre(model)["sq_dist"]).alias("wssse"))


def cycle_summary(df: DataFrame, model: FittedModel) -> DataFrame:
    """One row: training row count, WSSSE and the earliest reading with its cluster.

    Everything a published status needs comes out of a single aggregation.
    """
    n = nearest_centre(model)
    first = F.min(F.struct(earliest_key(), n["cluster"].alias("cluster")))
    return (df.agg(F.count(F.lit(1)).alias("training_rows"), F.sum(n["sq_dist"]).alias("wssse"),
                   first.alias("_e"))
            .select(F.col("_e.col1._id").alias("_id"), F.col("_e.col1.date").alias("date"),
                    F.col("_e.cluster").alias("cluster"), "training_rows", "wssse"))


def cluster_sizes(predicted: DataFrame) -> DataFrame:
    """Rows per canonical cluster (clusters with no rows are absent)."""
    return predicted.groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"))
