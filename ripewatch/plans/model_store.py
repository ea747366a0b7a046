"""Saving fitted models where Spark's own loader finds them, and loading the registered one.

A model is saved in Spark's pipeline layout, so ``PipelineModel.load`` reads it, and the loaded
pipeline scales raw readings itself.  Nothing is ever overwritten or deleted: if something is
already at the wanted path, the model goes to the next free folder beside it.  The models table
holds both the path asked for and the folder used, so its newest record for a path names the
model in effect there.
"""

from __future__ import annotations

from itertools import count

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripewatch.operators.kmeans import FittedModel, canonical, scaling_bounds
from ripewatch.sources.records import committed_keys, exists, read_records, write_records

MODEL_RECORD = "filePath string, uid string, location string"


def free_location(spark: SparkSession, path: str) -> str:
    """``path`` if nothing is there, else the first free one of ``<path>-2``, ``<path>-3``, ..."""
    path = path.rstrip("/")
    return next(p for p in (path if n == 1 else f"{path}-{n}" for n in count(1)) if not exists(spark, p))


def save_model(spark: SparkSession, model: FittedModel, path: str) -> str:
    """Save ``model`` at ``path``, or beside it if that is taken; returns the folder used.

    Fails on write errors.
    """
    location = free_location(spark, path)
    model.pipeline.write().save(location)
    return location


def load_model(spark: SparkSession, location: str) -> FittedModel:
    """The model saved in the folder ``location``, with its scaling bounds."""
    pipeline = PipelineModel.load(location)
    centres = canonical(c.tolist() for c in pipeline.stages[-1].clusterCenters())
    return FittedModel(pipeline, scaling_bounds(pipeline.stages[0].getStatement()), centres)


def register_model(spark: SparkSession, models_table: str, run_id: int, model_path: str, uid: str,
                   location: str | None = None) -> None:
    """Record that the run saved model ``uid`` for ``model_path``, in the folder ``location``.

    The record holds ``run_id, filePath, uid, location``; a rerun replaces it.
    """
    row = spark.createDataFrame([(model_path, uid, location or model_path)], MODEL_RECORD)
    write_records(row, models_table, "run_id", int(run_id))


def registered_models(spark: SparkSession, models_table: str) -> DataFrame:
    """The record of every run; none if no model was ever registered."""
    if not committed_keys(spark, models_table):
        return spark.createDataFrame([], f"{MODEL_RECORD}, run_id bigint")
    return read_records(spark, models_table, "run_id")


def load_registered(spark: SparkSession, models_table: str, model_path: str) -> FittedModel:
    """The model that the newest run registered for ``model_path``.

    It is an error if no run did, or if the folder holds another model than the one recorded.
    """
    record = registered_models(spark, models_table).where(F.col("filePath") == model_path).orderBy(
        F.desc("run_id")).first()
    if record is None:
        raise LookupError(f"no model is registered for {model_path}")
    model = load_model(spark, record["location"])
    if model.uid != record["uid"]:
        raise ValueError(f"{record['location']} holds model {model.uid}, but {record['uid']} is registered")
    return model
