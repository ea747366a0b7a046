"""Audits of the model registrations and status posts left by refresh cycles.

``model_log`` holds the ``(filePath, uid)`` posts of each run with the
receiving service's response code; ``status_log`` the ``(type, msg)`` posts,
where ``type`` is the model path.  Paths compare as exact text.  A
registration succeeded when its code is 200; a null code means no response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK = 200


def _ok() -> F.Column:
    return F.col("http_code") == F.lit(OK)


def latest_model_record(model_log: DataFrame) -> DataFrame:
    """Per path, the latest successful registration and the number of runs that registered it."""
    return (model_log.where(_ok())
            .groupBy("filePath")
            .agg(F.max(F.struct("posted_at", "run_id", "uid")).alias("_l"),
                 F.count_distinct("run_id").alias("registrations"))
            .select("filePath", F.col("_l.uid").alias("uid"),
                    F.col("_l.posted_at").alias("posted_at"), "registrations"))


def failed_registrations(model_log: DataFrame) -> DataFrame:
    """Runs with no successful registration, with attempts and the last attempt's outcome."""
    cols = model_log.columns
    last = F.struct("posted_at", F.col("http_code").isNotNull().alias("has_code"),
                    "http_code", "filePath", "uid")
    per_run = model_log.groupBy("run_id").agg(
        F.max(F.coalesce(_ok(), F.lit(False))).alias("_any_ok"),
        F.count_distinct(F.struct(*cols)).alias("attempts"),
        F.max(last).alias("_l"))
    return (per_run.where(~F.col("_any_ok"))
            .select("run_id", F.col("_l.filePath").alias("filePath"), F.col("_l.uid").alias("uid"),
                    "attempts", F.col("_l.posted_at").alias("last_posted_at"),
                    F.col("_l.http_code").alias("last_code")))


def cycle_log(model_log: DataFrame, status_log: DataFrame) -> DataFrame:
    """One row per run in either log: registration and status outcome, and when it started.

    Both logs are deduplicated and unioned, then a single aggregation on
    ``run_id`` produces every column (no join).
    """
    m = model_log.distinct().select(
        "run_id", "posted_at", F.lit(True).alias("_is_model"),
        F.coalesce(_ok(), F.lit(False)).alias("_ok"),
        F.when(_ok(), F.struct("posted_at", "uid")).alias("_reg"))
    s = status_log.distinct().select(
        "run_id", "posted_at", F.lit(False).alias("_is_model"),
        F.coalesce(_ok(), F.lit(False)).alias("_ok"),
        F.lit(None).cast(m.schema["_reg"].dataType).alias("_reg"))
    both = m.unionByName(s)
    return both.groupBy("run_id").agg(
        F.coalesce(F.max(F.when(F.col("_is_model"), F.col("_ok"))), F.lit(False)).alias("registered"),
        F.max("_reg")["uid"].alias("uid"),
        F.count(F.when(~F.col("_is_model"), F.lit(1))).cast("bigint").alias("statuses"),
        F.coalesce(F.max(F.when(~F.col("_is_model"), F.col("_ok"))), F.lit(False)).alias("status_ok"),
        F.min("posted_at").alias("started_at"))


def stored_model_per_path(saved_models: DataFrame) -> DataFrame:
    """Per path, the uid of the latest stored model (null ``saved_at`` lowest, ties to greatest uid)."""
    return (saved_models.groupBy("filePath")
            .agg(F.max(F.struct(F.col("saved_at").isNotNull().alias("has"), "saved_at", "uid"))
                 .alias("_s"))
            .select("filePath", F.col("_s.uid").alias("stored_uid")))


def registry_consistency(model_log: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Per registered path: does the latest successful registration name the stored model?"""
    latest = latest_model_record(model_log).select(
        "filePath", F.col("uid").alias("registered_uid"))
    joined = latest.join(stored_model_per_path(saved_models), "filePath", "left")
    return joined.select("filePath", "registered_uid", "stored_uid",
                         F.coalesce(F.col("registered_uid") == F.col("stored_uid"),
                                    F.lit(False)).alias("matches"))
