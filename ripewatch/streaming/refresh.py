"""Streaming refresh: store each micro-batch, then rerun the whole cycle on all history.

A new extreme value rescales every earlier reading, so the model cannot be
updated incrementally; each batch with new rows refits on the whole history
(as the batch cycle does on the whole collection), with ``run_id`` = batch id.
A batch whose history has no valid row or a constant channel is stored but
not fitted.  A batch without new rows publishes nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripewatch.operators.bounds import CannotFit
from ripewatch.plans.cycle import CycleOutputs, read_status, run_cycle, run_on_documents
from ripewatch.sources.records import committed_keys
from ripewatch.streaming.changes import DocumentTable, read_current, store_changes
from ripewatch.streaming.ingest import compact_history, read_history, store_batch


class RefreshLayout:
    """Locations of one refresh: its output folder, tied to one checkpoint, and its model path.

    The model path lies in the output folder if none is given.
    """

    def __init__(self, root: str, model: str | None = None):
        self.root = root.rstrip("/")
        self.model = model or posixpath.join(self.root, "model")
        self.cycle = CycleOutputs(posixpath.join(self.root, "cycle"))

    @property
    def history(self) -> str:
        return posixpath.join(self.root, "history")

    @property
    def checkpoint(self) -> str:
        return posixpath.join(self.root, "checkpoint")


def refit(spark: SparkSession, layout: RefreshLayout, batch_id: int) -> bool:
    """Run the cycle on all history as run ``batch_id``; False when it cannot be fitted yet."""
    history = read_history(spark, layout.history).drop("batch_id")
    try:
        run_cycle(history, layout.cycle.root, layout.model, int(batch_id))
    except CannotFit:
        return False
    return True


def refresh_batch(layout: RefreshLayout, compact_every: int = 100):
    """The per-micro-batch function: store the batch, then refit on all history.

    A batch whose status is already published, but which the stream had not yet recorded as done
    when it stopped, is left as it is.  Every ``compact_every`` batches the history before the
    current batch is compacted, so each refit lists a bounded number of folders.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_keys(batch.sparkSession, layout.cycle.status):
            return
        if not store_batch(batch, layout.history, batch_id):
            return
        spark = batch.sparkSession
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_history(spark, layout.history, batch_id - 1)
        refit(spark, layout, batch_id)
    return process


def changes_batch(layout: RefreshLayout, documents: DocumentTable):
    """The per-micro-batch function for change events: merge them, then refit on all documents.

    A batch without events publishes nothing; one that leaves nothing to fit is merged only.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty() or batch_id in committed_keys(spark, layout.cycle.status):
            return
        store_changes(batch, documents, batch_id)
        try:
            run_on_documents(read_current(spark, documents), layout.cycle.root, layout.model, int(batch_id))
        except CannotFit:
            pass
    return process


def start_changes_refresh(stream: DataFrame, layout: RefreshLayout, documents: DocumentTable, **trigger):
    """Start a refresh driven by the change feed; ``documents`` holds the documents to begin with."""
    return start_refresh(stream, layout, process=changes_batch(layout, documents), **trigger)


def start_refresh(stream: DataFrame, layout: RefreshLayout, available_now: bool = True,
                  processing_time: str = "10 minutes", process=None):
    """Start the refresh stream; ``process`` replaces the per-batch function if given."""
    writer = (stream.writeStream.option("checkpointLocation", layout.checkpoint)
              .foreachBatch(process or refresh_batch(layout)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def latest_status(spark: SparkSession, layout: RefreshLayout) -> DataFrame:
    """The status row of the last published batch, with the cycle's columns; none before that."""
    runs = committed_keys(spark, layout.cycle.status)
    return read_status(spark, layout.cycle.status, runs[-1] if runs else None)


def duplicate_runs(spark: SparkSession, layout: RefreshLayout) -> DataFrame:
    """One row ``duplicate_runs``: run ids with more than one model or status record in the files."""
    def dups(table: str) -> DataFrame:
        return (spark.read.parquet(table).groupBy("run_id").count()
                .where(F.col("count") > 1).select("run_id"))
    both = dups(layout.cycle.models).unionByName(dups(layout.cycle.status)).distinct()
    return both.agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_runs"))
