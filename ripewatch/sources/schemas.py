"""Declared schemas of every table the jobs read.

Reading with a declared schema avoids a schema-inference pass over the data and
pins the types the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight gas channels, in the order the feature vector uses.
CHANNELS: tuple[str, ...] = ("C2H5OH", "C3H8", "C4H10", "CH4", "CO", "H2", "NH3", "NO2")

# The ten fields the model uses: id, reading time and the eight channels.
MODEL_FIELDS: tuple[str, ...] = ("_id", "date", *CHANNELS)

_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampType()


def _channels() -> list[T.StructField]:
    return [T.StructField(c, _D) for c in CHANNELS]


READINGS = T.StructType(
    [T.StructField("_id", _S), T.StructField("date", _TS), *_channels(),
     T.StructField("device", _S), T.StructField("ingested_at", _TS),
     T.StructField("firmware", _S), T.StructField("note", _S)]
)

READING_CHANGES = T.StructType(
    [T.StructField("change_id", T.LongType()), T.StructField("op", _S),
     T.StructField("_id", _S), T.StructField("cluster_time", _TS),
     T.StructField("date", _TS), *_channels(), T.StructField("device", _S)]
)

MODEL_LOG = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("filePath", _S),
     T.StructField("uid", _S), T.StructField("posted_at", _TS),
     T.StructField("http_code", T.IntegerType())]
)

STATUS_LOG = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("type", _S),
     T.StructField("msg", _S), T.StructField("posted_at", _TS),
     T.StructField("http_code", T.IntegerType())]
)

SAVED_MODELS = T.StructType(
    [T.StructField("uid", _S), T.StructField("filePath", _S), T.StructField("saved_at", _TS),
     T.StructField("k", T.IntegerType()), T.StructField("maxIter", T.IntegerType()),
     T.StructField("seed", T.LongType()), T.StructField("tol", _D),
     T.StructField("initSteps", T.IntegerType()), T.StructField("initMode", _S),
     T.StructField("channels", T.ArrayType(_S)), T.StructField("lower", T.ArrayType(_D)),
     T.StructField("upper", T.ArrayType(_D))]
)

MODEL_CENTRES = T.StructType(
    [T.StructField("uid", _S), T.StructField("centre_index", T.IntegerType()),
     T.StructField("centre", T.ArrayType(_D))]
)

MODEL_HISTORY = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("uid", _S), T.StructField("filePath", _S),
     T.StructField("snapshot_at", _TS), T.StructField("saved_at", _TS),
     T.StructField("channels", T.ArrayType(_S)), T.StructField("lower", T.ArrayType(_D)),
     T.StructField("upper", T.ArrayType(_D))]
)

HISTORY_CENTRES = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("centre_index", T.IntegerType()),
     T.StructField("centre", T.ArrayType(_D))]
)

TABLES: dict[str, T.StructType] = {
    "readings": READINGS,
    "reading_changes": READING_CHANGES,
    "model_log": MODEL_LOG,
    "status_log": STATUS_LOG,
    "saved_models": SAVED_MODELS,
    "model_centres": MODEL_CENTRES,
    "model_history": MODEL_HISTORY,
    "history_centres": HISTORY_CENTRES,
}
