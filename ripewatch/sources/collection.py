"""Loading the sensor collection.

``load_collection`` reads any Spark data source (Parquet and JSON are built in;
a document-database connector plugs in through ``fmt`` and ``options``) and
projects it to the ten fields the model uses, bound by name.  Channels stored
as another numeric type are cast to double; a non-numeric channel is an error
that names it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripewatch.sources.schemas import CHANNELS, MODEL_FIELDS, READINGS

# Formats that carry their own schema in file footers; reading it is a metadata
# lookup, not a data pass.
_SELF_DESCRIBING = {"parquet", "orc"}


def _numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def load_collection(
    spark: SparkSession,
    location: str | None,
    fmt: str = "parquet",
    schema: T.StructType = READINGS,
    fields: Sequence[str] = MODEL_FIELDS,
    **options: str,
) -> DataFrame:
    """Read the collection with declared types and keep only ``fields``.

    Values are passed through unchanged, nulls, NaN and infinities included;
    rows are neither filtered nor deduplicated.  Fields the model doesn't use are null where
    the source lacks them.
    """
    declared = {f.name: f for f in schema.fields}
    missing = [f for f in fields if f not in declared]
    if missing:
        raise ValueError(f"fields not in the declared schema: {missing}")
    if fmt == "json":
        # A channel given as text would otherwise turn into null; this way it is an error.
        options.setdefault("mode", "FAILFAST")
    reader = spark.read.format(fmt).options(**options)
    read_fields: list[T.StructField] = []
    if fmt in _SELF_DESCRIBING:
        stored = {f.name: f.dataType for f in reader.load(location).schema.fields}
        for name in fields:
            if name not in stored and name not in MODEL_FIELDS:
                read_fields.append(declared[name])
                continue
            if name not in stored:
                raise ValueError(f"field {name!r} is missing from {location}")
            want, have = declared[name].dataType, stored[name]
            if name in CHANNELS and not _numeric(have):
                raise TypeError(f"channel {name!r} is stored as {have.simpleString()}, not a number")
            # Read numeric channels as stored and cast below; everything else as declared.
            read_fields.append(T.StructField(name, have if name in CHANNELS else want))
    else:
        read_fields = [declared[n] for n in fields]
    df = reader.schema(T.StructType(read_fields)).load(location) if location else reader.schema(
        T.StructType(read_fields)).load()
    return df.select([F.col(n).cast(declared[n].dataType).alias(n) for n in fields])


def load_live_collection(
    spark: SparkSession,
    connection_uri: str,
    database: str,
    collection: str,
    fmt: str = "mongodb",
    **options: str,
) -> DataFrame:
    """Read the readings straight from a live document-database collection.

    This is the original job's source.  It needs the database's Spark connector
    on the classpath (format ``mongodb`` for the 10.x connector); the schema is
    declared, so the connector does not sample documents to infer one.  Each
    call reads a fresh snapshot of the collection.
    """
    opts = {"connection.uri": connection_uri, "database": database, "collection": collection}
    opts.update(options)
    reader = spark.read.format(fmt).options(**opts)
    declared = {f.name: f for f in READINGS.fields}
    df = reader.schema(T.StructType([declared[n] for n in MODEL_FIELDS])).load()
    return df.select([F.col(n).cast(declared[n].dataType).alias(n) for n in MODEL_FIELDS])
