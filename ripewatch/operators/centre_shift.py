"""How far cluster centres move from one refit of a model to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripewatch.sources.schemas import CHANNELS


def _by_name(values: Column, names: Column) -> Column:
    """``values``, which are in the order of ``names``, in the order of the eight channels."""
    return F.array(*(F.get(values, F.array_position(names, c).cast("int") - 1) for c in CHANNELS))


def centre_shift(model_history: DataFrame, history_centres: DataFrame) -> DataFrame:
    """Per pair of consecutive models on one path and per cluster, the distance its centre moved.

    Models follow each other by ``saved_at``, then ``run_id``.  A cluster is a centre's rank
    among its model's centres, compared channel by channel, so numbering and channel order
    don't matter.  ``moved`` is null where one of the models lacks the cluster;
    ``bounds_changed`` tells that a channel is scaled differently.  Repeated rows count once.
    """
    models = model_history.dropDuplicates(["run_id"])
    ranked = (history_centres.dropDuplicates(["run_id", "centre_index"])
              .join(models.select("run_id", "channels"), "run_id")
              .groupBy("run_id").agg(F.array_sort(F.collect_list(_by_name(F.col("centre"), F.col("channels"))))
                                     .alias("centres")))
    state = models.join(ranked, "run_id", "left").select("filePath", "saved_at", "run_id", F.struct(
        "run_id", F.coalesce("centres", F.array().cast("array<array<double>>")).alias("centres"),
        _by_name(F.col("lower"), F.col("channels")).alias("lower"),
        _by_name(F.col("upper"), F.col("channels")).alias("upper")).alias("now"))
    order = Window.partitionBy("filePath").orderBy("saved_at", "run_id")
    pairs = state.withColumn("was", F.lag("now").over(order)).where("was is not null")
    clusters = F.greatest(F.size("was.centres"), F.size("now.centres"))
    rows = pairs.where(clusters > 0).select("*", F.explode(F.sequence(F.lit(0), clusters - 1)).alias("cluster"))
    squares = F.zip_with(F.get("was.centres", "cluster"), F.get("now.centres", "cluster"),
                         lambda a, b: (a - b) * (a - b))
    same = F.col("was.lower").eqNullSafe(F.col("now.lower")) & F.col("was.upper").eqNullSafe(F.col("now.upper"))
    return rows.select("filePath", F.col("was.run_id").alias("previous_run_id"), "run_id", "cluster",
                       F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("moved"),
                       (~same).alias("bounds_changed"))
