"""Appending a readings stream to a history table, exactly once per input row.

Each micro-batch is written as the records of its batch id; a batch replayed
after a failure writes a newer attempt of the same batch id, which replaces the
earlier one for every reader.  Late and invalid rows are kept.

A long-running stream leaves one folder per batch.  ``compact_history`` folds
all batches up to a given one into a single compacted version (rows keep their
``batch_id``), and readers take that version plus the batches after it, so the
number of folders a reader lists stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripewatch.sources.records import committed_keys, read_records, write_records

BATCH = "batch_id"
UPTO = "upto"


def compacted_path(history: str) -> str:
    return history.rstrip("/") + "-compacted"


def store_batch(batch: DataFrame, history: str, batch_id: int) -> bool:
    """Write one micro-batch into ``history``; False when it held no rows.

    The batch is computed once, by the write; whether it held rows is read
    back from the written files' footers.
    """
    path = write_records(batch, history, BATCH, int(batch_id))
    return batch.sparkSession.read.parquet(path).count() > 0


def start_ingest(stream: DataFrame, history: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None):
    """Start the stream that appends every micro-batch to ``history``."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: store_batch(df, history, bid)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 minutes")
    return writer.start()


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The history: every stored row once, with the ``batch_id`` that stored it.

    Opens the newest compacted version, if there is one, and the batches after it.
    """
    upto = max(committed_keys(spark, compacted_path(history)), default=None)
    if upto is None:
        return read_records(spark, history, BATCH)
    base = read_records(spark, compacted_path(history), UPTO, [upto]).drop(UPTO)
    later = [b for b in committed_keys(spark, history) if b > upto]
    return base.unionByName(read_records(spark, history, BATCH, later)) if later else base


def compact_history(spark: SparkSession, history: str, through_batch: int) -> None:
    """Fold every stored batch up to ``through_batch`` into one compacted version.

    Rows and their ``batch_id`` are unchanged; a batch stored later with a
    smaller id than ``through_batch`` would be hidden, so compact only batches
    the stream has committed.
    """
    rows = read_history(spark, history).where(F.col(BATCH) <= F.lit(int(through_batch)))
    write_records(rows, compacted_path(history), UPTO, int(through_batch))
