"""The refresh cycle: snapshot -> validate -> scale -> fit -> save -> register -> publish.

One cycle, given raw readings (and optionally a change feed), does:

1. snapshot the collection (latest version per document) and write it out for the
   length of the run -- this cuts the lineage, so every later pass and any recomputation
   after a lost executor reads the written files instead of re-deduplicating;
2. quarantine snapshot documents with an invalid channel;
3. take the bounds of the valid rows in one aggregation and check them (no
   rows or a constant channel is an error naming the cause);
4. fit the scaling + k-means pipeline (MLlib);
5. save the model with its bounds for the model path (see ``plans.model_store``);
6. append the model record ``(run_id, filePath, uid, location)``;
7. score the earliest reading with the model just saved (the same centres and
   bounds the saved pipeline holds) and append the status record, with the
   training row count and WSSSE from the same single pass.

Outputs are record tables keyed by ``run_id`` (see ``sources.records``), so a
rerun of a run_id replaces that run's records.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripewatch.operators.bounds import collect_bounds
from ripewatch.operators.changes import current_documents
from ripewatch.operators.kmeans import FittedModel, cycle_summary, fit_kmeans
from ripewatch.operators.snapshot import clean_readings, quarantine, snapshot_readings
from ripewatch.plans.model_store import register_model, save_model
from ripewatch.sources.records import committed_keys, passing_folder, read_records, write_records
from ripewatch.sources.schemas import CHANNELS

# The status text the cycle publishes whatever the cluster.  It is a fixed
# message, not a food-safety verdict.
DEFAULT_MESSAGE = "Your food is in good condition :)"

STATUS_COLUMNS = ("run_id", "type", "msg", "_id", "date", "cluster")
CYCLE_COLUMNS = ("type", "msg", "_id", "date", "cluster", "training_rows", "wssse")
CYCLE_SCHEMA = ("type string, msg string, _id string, date timestamp, cluster int, training_rows bigint, "
                "wssse double")


@dataclass(frozen=True)
class CycleOutputs:
    """Table locations of one output folder."""

    root: str

    def path(self, name: str) -> str:
        """Location of table or model ``name`` in this folder."""
        return posixpath.join(self.root.rstrip("/"), name)

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def models(self) -> str:
        return self.path("models")

    @property
    def status(self) -> str:
        return self.path("status")


def message_column(cluster: Column, messages: Mapping[int, str] | None = None) -> Column:
    """The status text for ``cluster``: the caller's text when given, else the fixed one."""
    msg = None
    for k, text in sorted((messages or {}).items()):
        msg = (F.when(cluster == F.lit(int(k)), F.lit(text)) if msg is None
               else msg.when(cluster == F.lit(int(k)), F.lit(text)))
    default = F.lit(DEFAULT_MESSAGE)
    return default if msg is None else msg.otherwise(default)


def publish_status(clean: DataFrame, model: FittedModel, status_table: str, run_id: int,
                   model_path: str, messages: Mapping[int, str] | None = None) -> None:
    """Score the earliest training reading with ``model`` and append the run's status record.

    The record is the output of one aggregation over the training rows; it is
    written straight from the executors, nothing passes through the driver.
    """
    summary = cycle_summary(clean, model)
    status = summary.select(
        F.lit(model_path).alias("type"), message_column(F.col("cluster"), messages).alias("msg"),
        "_id", "date", "cluster", "training_rows", "wssse")
    write_records(status.coalesce(1), status_table, "run_id", int(run_id))


def run_cycle(readings: DataFrame, out_dir: str, model_path: str, run_id: int,
              changes: DataFrame | None = None,
              messages: Mapping[int, str] | None = None,
              channels: Sequence[str] = CHANNELS,
              on_invalid: str = "skip") -> DataFrame:
    """Run one refresh cycle and return its published status row read back.

    Columns: ``type, msg, _id, date, cluster, training_rows, wssse``.
    ``on_invalid="skip"`` quarantines documents with an invalid channel and
    trains on the rest; ``"error"`` fails the cycle when there is any.
    """
    current = snapshot_readings(readings) if changes is None else current_documents(readings, changes)
    return run_on_documents(current, out_dir, model_path, run_id, messages, channels, on_invalid)


def run_on_documents(current: DataFrame, out_dir: str, model_path: str, run_id: int,
                     messages: Mapping[int, str] | None = None, channels: Sequence[str] = CHANNELS,
                     on_invalid: str = "skip") -> DataFrame:
    """``run_cycle`` for documents that are already the current ones, one row per ``_id``."""
    if on_invalid not in ("skip", "error"):
        raise ValueError(f"on_invalid must be 'skip' or 'error', not {on_invalid!r}")
    spark = current.sparkSession
    out = CycleOutputs(out_dir)
    with passing_folder(spark, out.path("work"), "snapshot") as folder:
        current.write.parquet(folder)
        _publish_run(spark.read.parquet(folder), out, model_path, run_id, messages, channels, on_invalid)
    return read_status(spark, out.status, run_id)


def _publish_run(snapshot: DataFrame, out: CycleOutputs, model_path: str, run_id: int,
                 messages: Mapping[int, str] | None, channels: Sequence[str], on_invalid: str) -> None:
    """Everything a run leaves behind, from its written snapshot."""
    spark = snapshot.sparkSession
    rejected = spark.read.parquet(
        write_records(quarantine(snapshot, channels), out.quarantine, "run_id", int(run_id)))
    if on_invalid == "error":
        first = rejected.select("_id", "reason").limit(1).collect()
        if first:
            raise ValueError(f"invalid reading {first[0]['_id']!r} ({first[0]['reason']})")
    clean = clean_readings(snapshot, channels)
    bounds = collect_bounds(clean, channels)
    bounds.check()
    fitted = fit_kmeans(clean, bounds)
    location = save_model(spark, fitted, model_path)
    register_model(spark, out.models, run_id, model_path, fitted.uid, location)
    publish_status(clean, fitted, out.status, run_id, model_path, messages)


def read_status(spark: SparkSession, status_table: str, run_id: int | None = None) -> DataFrame:
    """The status record of ``run_id`` (or of every run), with the cycle's columns.

    If no run has published a status yet, there are no rows.
    """
    if run_id is None and not committed_keys(spark, status_table):
        return spark.createDataFrame([], CYCLE_SCHEMA)
    runs = None if run_id is None else [int(run_id)]
    return read_records(spark, status_table, "run_id", runs).select(*CYCLE_COLUMNS)
