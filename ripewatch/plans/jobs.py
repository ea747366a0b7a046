"""Named jobs over a folder of tables.

Each function takes a session and ``root``, the folder holding the tables as
``<name>.parquet``, and returns the job's result as a DataFrame.  Jobs that
write tables (snapshots, models, record tables) put them in a fresh folder
under the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripewatch.functions.validity import all_valid
from ripewatch.operators import archive as AR
from ripewatch.operators import bounds as B
from ripewatch.operators import kmeans as KM
from ripewatch.operators import lateness as LT
from ripewatch.operators import outages as OT
from ripewatch.operators import pick, scale
from ripewatch.operators import registry as RG
from ripewatch.operators import snapshot as S
from ripewatch.operators.centre_shift import centre_shift as shifted_centres
from ripewatch.operators.changes import apply_changes, current_documents
from ripewatch.operators.cluster_counts import compare_cluster_counts as evaluate_counts
from ripewatch.operators.replay import replay_statuses
from ripewatch.operators.robust_bounds import robust_bounds as quantile_bounds
from ripewatch.operators.stability import cluster_stability as resampled_fits
from ripewatch.plans import cycle as C
from ripewatch.plans import model_store as MS
from ripewatch.plans.workspace import run_folder
from ripewatch.sources import collection
from ripewatch.sources.records import read_records, write_records
from ripewatch.sources.schemas import CHANNELS, TABLES
from ripewatch.sources.tables import read_table, table_path
from ripewatch.streaming import box_hours, changes, ingest, refresh, scoring
from ripewatch.streaming.sources import file_stream, run_to_end

# A run number for jobs run on their own, outside a scheduled refresh.
STANDALONE_RUN = 1


# ---- collection ----------------------------------------------------------------------------

def load_collection(spark: SparkSession, root: str) -> DataFrame:
    """The readings with declared types, projected to the ten fields the model uses."""
    return collection.load_collection(spark, table_path(root, "readings"))


def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every raw reading with an invalid channel, written to a quarantine table and read back."""
    rejected = S.validate_readings(read_table(spark, root, "readings"))
    path = write_records(rejected, run_folder(spark, "quarantine"), "run_id", STANDALONE_RUN)
    return spark.read.parquet(path)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw readings and documents per first failing channel and fault."""
    return S.quarantine_summary(read_table(spark, root, "readings"))


def device_health(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor box: readings, documents, rejected readings and reading-time range."""
    return S.device_health(read_table(spark, root, "readings"))


def sensor_outages(spark: SparkSession, root: str, gap: timedelta = OT.GAP) -> DataFrame:
    """When each sensor box fell silent for more than ``gap``, and when it came back."""
    return OT.sensor_outages(snapshot_readings(spark, root), gap)


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return S.snapshot_readings(read_table(spark, root, "readings"))


def snapshot_readings(spark: SparkSession, root: str) -> DataFrame:
    """The current collection, one row per document id, written as a table and read back."""
    path = write_records(_snapshot(spark, root), run_folder(spark, "snapshot"),
                         "run_id", STANDALONE_RUN)
    return spark.read.parquet(path)


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Training rows: snapshot documents whose eight channels are non-null and finite."""
    return S.clean_readings(_snapshot(spark, root))


def apply_reading_changes(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot with the change feed merged in, written as the new snapshot version."""
    table = run_folder(spark, "documents")
    base = spark.read.parquet(write_records(_snapshot(spark, root), table, "version", 0))
    merged = apply_changes(base, read_table(spark, root, "reading_changes"))
    return spark.read.parquet(write_records(merged, table, "version", 1))


# ---- bounds and features -------------------------------------------------------------------

def column_min(spark: SparkSession, root: str) -> DataFrame:
    """``minVal_<field>`` of every model field over the training rows."""
    return B.column_min(clean_readings(spark, root))


def column_max(spark: SparkSession, root: str) -> DataFrame:
    """``maxVal_<field>`` of every model field over the training rows."""
    return B.column_max(clean_readings(spark, root))


def channel_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per-channel ``lo, hi, span, constant, rows`` of the training rows."""
    return B.channel_bounds(clean_readings(spark, root))


def robust_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per day and channel, bounds of all readings so far that single extreme values can't set."""
    return quantile_bounds(clean_readings(spark, root))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with every channel min-max scaled over the same rows.

    Two passes (bounds, then scaling), so both read the written snapshot
    instead of deduplicating the raw export twice.
    """
    return scale.minmax_scale(_training(spark, root))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """``_id`` and the ordered array of scaled channels."""
    return scale.assemble_features(minmax_scale(spark, root))


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The k-means input: feature arrays alone."""
    return scale.select_features(assemble_features(spark, root))


def _picked(spark: SparkSession, root: str, newest: bool) -> DataFrame:
    return pick.pick_scaled(clean_readings(spark, root), CHANNELS, newest=newest)


def earliest_reading(spark: SparkSession, root: str) -> DataFrame:
    """The oldest training row, scaled (null dates first, ties to the smallest ``_id``)."""
    return _picked(spark, root, newest=False)


def newest_reading(spark: SparkSession, root: str) -> DataFrame:
    """The newest training row, scaled (null dates last, ties to the smallest ``_id``)."""
    return _picked(spark, root, newest=True)


# ---- clustering ----------------------------------------------------------------------------

def _training(spark: SparkSession, root: str) -> DataFrame:
    """Training rows written once, so the fit and later passes reread only their ten fields."""
    path = write_records(S.clean_readings(_snapshot(spark, root)), run_folder(spark, "training"),
                         "run_id", STANDALONE_RUN)
    return spark.read.parquet(path)


def _fit(spark: SparkSession, root: str) -> tuple[DataFrame, KM.FittedModel]:
    clean = _training(spark, root)
    bounds = B.collect_bounds(clean)
    return clean, KM.fit_kmeans(clean, bounds)


def kmeans_fit(spark: SparkSession, root: str) -> DataFrame:
    """Centres of the two-cluster fit, one row per (cluster, channel), canonical order."""
    _, model = _fit(spark, root)
    return KM.centre_rows(spark, model)


def kmeans_cost(spark: SparkSession, root: str) -> DataFrame:
    """``rows, wssse`` of the fitted centres over all training rows."""
    clean, model = _fit(spark, root)
    return KM.cost(clean, model)


def kmeans_predict(spark: SparkSession, root: str) -> DataFrame:
    """``_id, cluster, sq_dist`` for every training row."""
    clean, model = _fit(spark, root)
    return KM.predict(clean, model)


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Training rows per fitted cluster."""
    clean, model = _fit(spark, root)
    return KM.cluster_sizes(KM.predict(clean, model))


def _written_features(clean: DataFrame) -> DataFrame:
    spark = clean.sparkSession
    features = scale.assemble_features(scale.minmax_scale(clean))
    return spark.read.parquet(write_records(features, run_folder(spark, "features"), "run_id", STANDALONE_RUN))


def compare_cluster_counts(spark: SparkSession, root: str) -> DataFrame:
    """Two to six clusters, each fitted on 70 % of the training rows and measured on the rest."""
    return evaluate_counts(_written_features(_training(spark, root)))


def cluster_stability(spark: SparkSession, root: str) -> DataFrame:
    """How far two-cluster fits on random resamples of the training rows agree with the fit on all."""
    clean, model = _fit(spark, root)
    return resampled_fits(_written_features(clean), model.centres)


def save_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save at a model path and return the centres of the model loaded back from it."""
    _, model = _fit(spark, root)
    location = MS.save_model(spark, model, run_folder(spark, "model"))
    return KM.centre_rows(spark, MS.load_model(spark, location))


def register_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save and register the model; return the run's models-table row read back."""
    _, model = _fit(spark, root)
    out = C.CycleOutputs(run_folder(spark, "cycle"))
    _save_and_register(spark, model, out)
    return MS.registered_models(spark, out.models).select("run_id", "filePath", "uid")


def _save_and_register(spark: SparkSession, model: KM.FittedModel, out: C.CycleOutputs) -> str:
    path = out.path("model")
    location = MS.save_model(spark, model, path)
    MS.register_model(spark, out.models, STANDALONE_RUN, path, model.uid, location)
    return path


def score_registered_model(spark: SparkSession, root: str) -> DataFrame:
    """The current documents scored with the model that a refresh cycle registered before.

    The scoring knows only the models table: it looks up the path's newest record and checks
    that the folder holds the model recorded.
    """
    out = C.CycleOutputs(run_folder(spark, "cycle"))
    path = out.path("model")
    readings = read_table(spark, root, "readings")
    C.run_cycle(readings, out.root, path, STANDALONE_RUN)
    model = MS.load_registered(spark, out.models, path)
    documents = current_documents(readings, read_table(spark, root, "reading_changes"))
    scores = KM.predict(S.clean_readings(documents), model)
    return spark.read.parquet(write_records(scores, out.path("scores"), "run_id", STANDALONE_RUN))


def _publish(spark: SparkSession, root: str, messages=None) -> DataFrame:
    clean, model = _fit(spark, root)
    out = C.CycleOutputs(run_folder(spark, "cycle"))
    path = _save_and_register(spark, model, out)
    saved = MS.load_registered(spark, out.models, path)
    C.publish_status(clean, saved, out.status, STANDALONE_RUN, path, messages)
    return read_records(spark, out.status, "run_id").select(*C.STATUS_COLUMNS)


def publish_status(spark: SparkSession, root: str) -> DataFrame:
    """Score the earliest training reading with the saved model; the run's status row read back."""
    return _publish(spark, root)


# Per-cluster texts a caller might publish instead of the fixed message; cluster 0
# has no entry and falls back to the fixed text.
EXAMPLE_MESSAGES = {1: "Readings match cluster 1: check the box"}


def publish_status_messages(spark: SparkSession, root: str) -> DataFrame:
    """As ``publish_status`` with a caller-given message per canonical cluster."""
    return _publish(spark, root, EXAMPLE_MESSAGES)


def run_cycle(spark: SparkSession, root: str) -> DataFrame:
    """One whole refresh cycle over the readings; the published status row."""
    out = run_folder(spark, "cycle")
    return C.run_cycle(read_table(spark, root, "readings"), out, out + "/model", STANDALONE_RUN)


def run_cycle_after_changes(spark: SparkSession, root: str) -> DataFrame:
    """A refresh cycle on the readings with the change feed merged in first."""
    out = run_folder(spark, "cycle")
    return C.run_cycle(read_table(spark, root, "readings"), out, out + "/model", STANDALONE_RUN,
                       changes=read_table(spark, root, "reading_changes"))


# ---- archived models -----------------------------------------------------------------------

def saved_model_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every archived model with its centre count and whether it can score readings."""
    return AR.catalog(read_table(spark, root, "saved_models"), read_table(spark, root, "model_centres"))


def _archive(spark: SparkSession, root: str):
    return read_table(spark, root, "saved_models"), read_table(spark, root, "model_centres")


def score_readings_saved_model(spark: SparkSession, root: str, uid: str | None = None) -> DataFrame:
    """Every training row scored by one archived model (default: the newest) with its own bounds."""
    saved, centres = _archive(spark, root)
    known = uid is None
    uid = uid or AR.default_uid(saved)
    models = AR.collect_models(saved, centres, [uid] if uid else [])
    if not (models or known):
        raise ValueError(f"no archived model has the uid {uid!r}")
    clean = clean_readings(spark, root)
    if not models:
        return clean.select("_id", F.lit(None).cast("int").alias("cluster"),
                            F.lit(None).cast("double").alias("sq_dist"))
    return AR.score_readings(clean, models[0])


def device_drift(spark: SparkSession, root: str, uid: str | None = None) -> DataFrame:
    """Per box and day, the share of training readings outside the box's usual cluster.

    Readings are scored by one archived model (default: the newest) with its own bounds.
    """
    saved, centres = _archive(spark, root)
    uid = uid or AR.default_uid(saved)
    models = AR.collect_models(saved, centres, [uid] if uid else [])
    snap = _snapshot(spark, root).where(all_valid())
    boxed = snap.withColumn("device", S.device_key())
    model = models[0] if models else AR.ArchivedModel(uid or "", (), (), (), ())
    return AR.device_drift(AR.score_readings(boxed, model, keep=("device", "date")))


def saved_model_cost(spark: SparkSession, root: str) -> DataFrame:
    """Every archived model's WSSSE over the training rows, with scored and unscored counts."""
    return AR.models_cost(clean_readings(spark, root), AR.collect_models(*_archive(spark, root)))


def backfill_clusters_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each current reading scored by the archived model in effect when it was exported; written as a table."""
    saved, centres = _archive(spark, root)
    prepared = AR.prepared_models(saved, centres)
    rows = _snapshot(spark, root).where(all_valid()).select("_id", "ingested_at", *CHANNELS)
    scores = AR.backfill(rows, prepared)
    path = write_records(scores, run_folder(spark, "backfill"), "run_id", STANDALONE_RUN)
    return spark.read.parquet(path)


# ---- registration and status logs ----------------------------------------------------------

def centre_shift(spark: SparkSession, root: str) -> DataFrame:
    """How far each cluster centre moved between consecutive models of one path."""
    return shifted_centres(read_table(spark, root, "model_history"), read_table(spark, root, "history_centres"))


def replay_past_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Per past run, the training rows it saw, the reading its status was about and its cluster."""
    return replay_statuses(read_table(spark, root, "readings"), read_table(spark, root, "model_history"),
                           read_table(spark, root, "history_centres"))


def latest_model_record(spark: SparkSession, root: str) -> DataFrame:
    """Per model path, the registration in effect: the latest successfully posted uid."""
    return RG.latest_model_record(read_table(spark, root, "model_log"))


def failed_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose registration never succeeded, written as an error-log table and read back."""
    failed = RG.failed_registrations(read_table(spark, root, "model_log"))
    path = write_records(failed, run_folder(spark, "failed_registrations"), "audit", STANDALONE_RUN)
    return spark.read.parquet(path)


def status_model_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each status post with the uid registered for its path when it was posted."""
    return RG.status_model_lookup(read_table(spark, root, "status_log"),
                                  read_table(spark, root, "model_log"))


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per refresh run, the readings taken before its first post but exported after it."""
    return LT.late_readings(read_table(spark, root, "readings"),
                            read_table(spark, root, "model_log"),
                            read_table(spark, root, "status_log"))


def cycle_log(spark: SparkSession, root: str) -> DataFrame:
    """One line per refresh cycle: registration and status outcome."""
    return RG.cycle_log(read_table(spark, root, "model_log"), read_table(spark, root, "status_log"))


def registry_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per registered path, whether the latest registration names the model stored there."""
    return RG.registry_consistency(read_table(spark, root, "model_log"),
                                   read_table(spark, root, "saved_models"))


# ---- streams -------------------------------------------------------------------------------
# A stream source reads a folder or a pattern.  The pattern names the one table, whether it is
# stored as a file or as a folder of part files.

def _table_stream(spark: SparkSession, root: str, name: str, **kw) -> DataFrame:
    path = table_path(root, name)
    return file_stream(spark, path.replace(f"{name}.parquet", f"{name[:-1]}[{name[-1]}].parquet"),
                       TABLES[name], **kw)


def ingest_readings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Readings appended from a stream to a history table, each row once, with its batch id."""
    out = run_folder(spark, "ingest")
    history, checkpoint = out + "/history", out + "/checkpoint"
    run_to_end(ingest.start_ingest(_table_stream(spark, root, "readings"), history, checkpoint))
    return ingest.read_history(spark, history)


def refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming refresh over the readings; the status row of the last published batch."""
    layout = refresh.RefreshLayout(run_folder(spark, "refresh"))
    run_to_end(refresh.start_refresh(_table_stream(spark, root, "readings"), layout))
    return refresh.latest_status(spark, layout)


def refresh_changes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Refresh driven by the change feed, merged batch by batch; the last published status row."""
    out = run_folder(spark, "changes-refresh")
    layout, table = refresh.RefreshLayout(out), changes.DocumentTable(out + "/documents")
    changes.create(table, _snapshot(spark, root))
    run_to_end(refresh.start_changes_refresh(_table_stream(spark, root, "reading_changes"), layout, table))
    return refresh.latest_status(spark, layout)


def stream_reading_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed applied as a stream to the collection snapshot; the final documents."""
    table = changes.DocumentTable(run_folder(spark, "documents"))
    changes.create(table, _snapshot(spark, root))
    run_to_end(changes.start_change_stream(_table_stream(spark, root, "reading_changes"), table))
    return changes.read_current(spark, table)


def compact_documents(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into the document table, fold its log into a new base, read it back."""
    table = changes.DocumentTable(run_folder(spark, "documents"))
    changes.create(table, _snapshot(spark, root))
    changes.store_changes(read_table(spark, root, "reading_changes"), table, 0)
    changes.compact(spark, table, 0)
    return changes.read_current(spark, table)


def stream_hourly_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's mean and range per sensor box and hour, kept up to date by a stream."""
    table = box_hours.HourTable(run_folder(spark, "levels"))
    run_to_end(box_hours.start_levels(_table_stream(spark, root, "readings"), table))
    return box_hours.read_levels(spark, table)


def stream_box_alerts(spark: SparkSession, root: str, uid: str | None = None) -> DataFrame:
    """The readings at which a sensor box's food moved to another cluster of an archived model."""
    table = box_hours.HourTable(run_folder(spark, "alerts"))
    run_to_end(box_hours.start_alerts(_table_stream(spark, root, "readings"), table,
                                      _archived_model(spark, root, uid)))
    return box_hours.read_alerts(spark, table)


def _archived_model(spark: SparkSession, root: str, uid: str | None) -> AR.ArchivedModel:
    """The archived model ``uid``, by default the newest; one without centres if there is none."""
    saved, centres = _archive(spark, root)
    uid = uid or AR.default_uid(saved)
    models = AR.collect_models(saved, centres, [uid] if uid else [])
    return models[0] if models else AR.ArchivedModel(uid or "", (), (), (), ())


def stream_score_readings(spark: SparkSession, root: str, uid: str | None = None) -> DataFrame:
    """Readings scored as they arrive by an archived model (default: the newest)."""
    model = _archived_model(spark, root, uid)
    out = run_folder(spark, "scores")
    run_to_end(scoring.start_scoring(_table_stream(spark, root, "readings"), model,
                                     out + "/scores", out + "/checkpoint"))
    return spark.read.parquet(out + "/scores")
