"""Table readers: a folder of ``<name>.parquet`` tables read with declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ripewatch.sources.collection import load_collection
from ripewatch.sources.schemas import READINGS, TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema; numeric channels become doubles."""
    if name in ("readings", "reading_changes"):
        return read_readings(spark, table_path(root, name), schema=TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_readings(spark: SparkSession, location: str, fmt: str = "parquet",
                  schema: T.StructType = READINGS, **options: str) -> DataFrame:
    """Readings or their changes from any Spark source, with all declared columns."""
    return load_collection(spark, location, fmt, schema, schema.names, **options)
