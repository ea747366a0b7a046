"""Scoring readings as they arrive, with an archived model.

The model's parameters are literals in a per-row projection, so the stream
needs no state and no join; Spark's file sink with a checkpoint appends each
micro-batch's scores exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ripewatch.operators.archive import ArchivedModel, score_readings
from ripewatch.operators.kmeans import FittedModel, predict


def start_scoring(stream: DataFrame, model: ArchivedModel, out: str, checkpoint: str,
                  available_now: bool = True, processing_time: str = "1 minute"):
    """Append ``_id, ingested_at, cluster, sq_dist`` of every arriving reading to ``out``.

    Readings with a null, NaN or infinite channel get null ``cluster`` and
    ``sq_dist``; nothing is deduplicated.
    """
    scores = score_readings(stream, model, keep=("_id", "ingested_at"), require_valid=True)
    writer = (scores.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def start_model_scoring(stream: DataFrame, model: FittedModel, out: str, checkpoint: str,
                        available_now: bool = True, processing_time: str = "1 minute"):
    """Append ``_id, cluster, sq_dist`` of every arriving reading under a fitted model.

    The same expressions as the batch ``kmeans.predict``, so a batch and a
    stream of the same rows get the same clusters and distances.
    """
    writer = (predict(stream, model).writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()
