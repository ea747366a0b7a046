"""Extended-JSON exports of the collection.

Document databases export ids, dates and non-finite numbers wrapped in objects:
``{"$oid": hex}``, ``{"$date": "2024-01-01T00:00:00.000Z"}`` and
``{"$numberDouble": "NaN" | "Infinity" | "-Infinity"}``.  Plain finite numbers
stay bare.  The reader declares the wrapped shapes, so the JSON source never
samples the data to infer a schema, and unwraps them with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripewatch.sources.schemas import CHANNELS, READINGS

# A channel is either a bare number or a {"$numberDouble": text} object; read
# it as text and decide per value.
EXPORT_SCHEMA = T.StructType(
    [T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
     T.StructField("date", T.StructType([T.StructField("$date", T.StringType())])),
     *[T.StructField(c, T.StringType()) for c in CHANNELS]]
)


def _unwrap_double(raw: Column) -> Column:
    """Parse a channel given as bare number text or as an object that names its type."""
    wrapped = F.coalesce(*(F.get_json_object(raw, f"$.{kind}")
                           for kind in ("$numberDouble", "$numberInt", "$numberLong")))
    text = F.when(F.trim(raw).startswith("{"), wrapped).otherwise(raw)
    return text.try_cast("double")


def _channel(name: str) -> Column:
    """A channel as a double; anything but a number is an error that names the channel."""
    raw, value = F.col(name), _unwrap_double(F.col(name))
    return F.when(value.isNotNull() | raw.isNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"channel {name!r} holds "), raw)).cast("double"))


def _time(name: str) -> Column:
    """A time given as ``{"$date": text}`` or as the text alone."""
    raw = F.col(name)
    return F.to_timestamp(F.when(raw.startswith("{"), F.get_json_object(raw, "$.$date")).otherwise(raw))


def read_exported_readings(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """An extended-JSON lines export as readings, with all their columns, for a refresh cycle."""
    raw = spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in READINGS])).options(
        **options).json(location)
    oid = F.when(F.col("_id").startswith("{"), F.get_json_object("_id", "$.$oid")).otherwise(F.col("_id"))
    columns = {"_id": oid, "date": _time("date"), "ingested_at": _time("ingested_at"), **{c: _channel(c) for c in CHANNELS}}
    return raw.select(*(columns.get(n, F.col(n)).alias(n) for n in READINGS.names))


def load_json_export(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Read an extended-JSON lines export into ``_id, date`` and eight double channels."""
    df = spark.read.schema(EXPORT_SCHEMA).options(**options).json(location)
    return df.select(
        F.col("_id").getField("$oid").alias("_id"),
        F.to_timestamp(F.col("date").getField("$date")).alias("date"),
        *[_unwrap_double(F.col(c)).alias(c) for c in CHANNELS],
    )
