"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripewatch.plans.workspace import shared_root
from ripewatch.sources.tables import table_path

# Words are runs of anything but ASCII white space (space, tab to carriage return).
SPACES = r"[\x20\x09-\x0D]+"

# Rows of a few dozen bytes, so at most some 50 MB.
BROADCAST_ROWS = 500_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under the folder ``root``, with the columns its files have."""
    return spark.read.parquet(table_path(root, name))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def cut(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read from there.

    Later passes start from those files, also after executors are lost.
    """
    context = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def join_counted(left: DataFrame, right: DataFrame, on: list[str], how: str = "left",
                 weight: Column | None = None) -> DataFrame:
    """Join with ``right`` broadcast if it has at most ``BROADCAST_ROWS`` rows, else shuffled.

    ``right`` must be narrow and cheap to count.  Rows that hold arrays count as ``weight`` rows.
    """
    if weight is None:
        small = right.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    else:
        small = (right.agg(F.sum(weight)).first()[0] or 0) <= BROADCAST_ROWS
    return left.join(F.broadcast(right) if small else right, on, how)


FILTER_BITS = 23


def bit_filter(df: DataFrame, column: str) -> bytes:
    """One bit for the high bits of each hash in ``column``: 1 MB, however many rows there are."""
    slot = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    rows = df.select(F.shiftright(slot, 5).alias("i"), slot.bitwiseAND(F.lit(31)).cast("int").alias("b")
                     ).groupBy("i").agg(F.bit_or(F.expr("shiftleft(1L, b)")).alias("bits")).collect()
    out = bytearray(1 << FILTER_BITS - 3)
    for i, bits in rows:
        out[4 * i:4 * i + 4] = bits.to_bytes(4, "little")
    return bytes(out)
