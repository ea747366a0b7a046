"""Streaming readers over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ripewatch.sources.schemas import READING_CHANGES, READINGS


def file_stream(spark: SparkSession, location: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder or path pattern with a declared schema.

    ``max_files_per_trigger`` bounds how much one micro-batch reads.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(location)


def readings_stream(spark: SparkSession, location: str, **kw) -> DataFrame:
    """Readings arriving as Parquet files in ``location``."""
    return file_stream(spark, location, READINGS, **kw)


def changes_stream(spark: SparkSession, location: str, **kw) -> DataFrame:
    """Change-feed events arriving as Parquet files in ``location``."""
    return file_stream(spark, location, READING_CHANGES, **kw)


def run_to_end(query) -> None:
    """Wait for a query started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
