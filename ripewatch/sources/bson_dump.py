"""The collection read from the database's binary backup, one file of documents without separators.

``spark.read`` gets a new format, ``bson_dump``.  The file is cut into equal parts, which tasks
read at once.  A part begins after the first document found in it, by its form and that of those
that follow, and ends where the next part begins.  So no pass over the whole file is needed to
find the documents.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ripewatch.sources.schemas import CHANNELS

PART_BYTES = 128 << 20
BATCH_ROWS = 20_000
MAX_DOCUMENT = 16 << 20  # no database stores larger ones

# A document is found where this many follow one another, or all that are left.
CHAIN = 3
_WINDOW = 1 << 16

_SCHEMA = pa.schema([("_id", pa.string()), ("date", pa.timestamp("us", "UTC")), *((c, pa.float64()) for c in CHANNELS)])


class DumpError(ValueError):
    """A dump that doesn't hold whole documents with numeric channels."""


def _length_prefixed(extra: int) -> Callable[[bytes, int], int]:
    return lambda data, at: struct.unpack_from("<i", data, at)[0] + extra


def _pattern_size(data: bytes, at: int) -> int:
    return data.index(0, data.index(0, at) + 1) + 1 - at


# Bytes that a value of each type takes.
_SIZES: dict[int, int | Callable[[bytes, int], int]] = {
    0x01: 8, 0x02: _length_prefixed(4), 0x03: _length_prefixed(0), 0x04: _length_prefixed(0), 0x05: _length_prefixed(5),
    0x06: 0, 0x07: 12, 0x08: 1, 0x09: 8, 0x0A: 0, 0x0B: _pattern_size, 0x0C: _length_prefixed(16), 0x0D: _length_prefixed(4),
    0x0E: _length_prefixed(4), 0x0F: _length_prefixed(0), 0x10: 4, 0x11: 8, 0x12: 8, 0x13: 16, 0x7F: 0, 0xFF: 0}
_NUMBERS = {0x01: "<d", 0x10: "<i", 0x12: "<q"}
_NULLS = (0x06, 0x0A)


def _value(name: str, kind: int, data: bytes, at: int) -> object:
    """The value of a field that the model uses."""
    if kind in _NULLS:
        return None
    if name == "_id" and kind == 0x07:
        return data[at:at + 12].hex()
    if name == "_id" and kind == 0x02:
        return data[at + 4:at + 3 + struct.unpack_from("<i", data, at)[0]].decode()
    if name == "date" and kind == 0x09:
        return struct.unpack_from("<q", data, at)[0] * 1000
    if name in CHANNELS and kind in _NUMBERS:
        return float(struct.unpack_from(_NUMBERS[kind], data, at)[0])
    what = f"channel {name!r}" if name in CHANNELS else f"field {name!r}"
    raise DumpError(f"{what} holds {'text' if kind == 0x02 else f'a value of type {kind:#04x}'}")


def _fields(data: bytes) -> Iterator[tuple[str, int, int]]:
    """Name, type and place of each field of a document, which must fill ``data``."""
    at = 4
    while kind := data[at]:
        end = data.index(0, at + 1)
        name, at = data[at + 1:end].decode(), end + 1
        yield name, kind, at
        size = _SIZES[kind]
        at += size if isinstance(size, int) else size(data, at)
    if at + 1 != len(data):
        raise ValueError("the fields don't fill the document")


def document_fields(data: bytes) -> dict[str, object]:
    """``_id``, ``date`` (microseconds) and the channels of one document, as far as it has them."""
    return {name: _value(name, kind, data, at) for name, kind, at in _fields(data) if name in _SCHEMA.names}


def _chained(file: pa.NativeFile, size: int, at: int) -> bool:
    """Whether well-formed documents follow one another from ``at``."""
    for _ in range(CHAIN):
        if at == size:
            return True
        length = int.from_bytes(file.read_at(4, at), "little")
        if not 5 <= length <= min(MAX_DOCUMENT, size - at) or file.read_at(1, at + length - 1) != b"\0":
            return False
        try:
            for _ in _fields(file.read_at(length, at)):
                pass
        except (KeyError, IndexError, ValueError, struct.error):
            return False
        at += length
    return True


def boundary(file: pa.NativeFile, size: int, start: int) -> int:
    """The place after the first document found from ``start`` on; 0 for 0, ``size`` if there is none.

    What looks like a document may be the rest of one, behind a number that happens to be the
    length of that rest.  Either way, it ends where a document ends.
    """
    if not start:
        return 0
    for window in range(start, size, _WINDOW):
        data = file.read_at(_WINDOW + 4, window)
        for i in range(min(_WINDOW, size - window)):
            # Documents are shorter than 2^24 bytes and begin with a field's type.
            if data[i + 3:i + 4] == b"\0" and data[i + 4:i + 5] and data[i + 4] in _SIZES and _chained(file, size, window + i):
                return window + i + int.from_bytes(data[i:i + 4], "little")
    return size


def read_part(path: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    """The documents of a dump between the boundaries that follow two places."""
    system, place = FileSystem.from_uri(path)
    size = system.get_file_info(place).size
    with system.open_input_file(place) as file:
        at, stop = boundary(file, size, start), boundary(file, size, end) if end < size else size
        file.seek(at)
        rows: list[dict[str, object]] = []
        while at < stop:
            head = file.read(4)
            length = int.from_bytes(head, "little")
            data = head + file.read(max(length - 4, 0))
            if len(head) < 4 or length < 5 or len(data) < length:
                raise DumpError(f"{path} ends inside the document at byte {at}")
            rows.append(document_fields(data))
            at += length
            if len(rows) == BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                rows = []
        if at != stop:
            raise DumpError(f"{path} holds no document at byte {stop}")
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


class _Part(InputPartition):
    def __init__(self, start: int, end: int) -> None:
        self.start, self.end = start, end


class _DumpReader(DataSourceReader):
    def __init__(self, path: str, part_bytes: int) -> None:
        self.path, self.part_bytes = path, part_bytes

    def partitions(self) -> list[InputPartition]:
        system, place = FileSystem.from_uri(self.path)
        size = system.get_file_info(place).size
        return [_Part(at, min(at + self.part_bytes, size)) for at in range(0, size, self.part_bytes)] or [_Part(0, 0)]

    def read(self, partition: _Part) -> Iterator[pa.RecordBatch]:
        return read_part(self.path, partition.start, partition.end)


class BsonDump(DataSource):
    """``spark.read.format("bson_dump").load(path)``; the option ``partBytes`` sets the size of parts."""

    @classmethod
    def name(cls) -> str:
        return "bson_dump"

    def schema(self) -> str:
        return "`_id` string, date timestamp, " + ", ".join(f"{c} double" for c in CHANNELS)

    def reader(self, schema) -> DataSourceReader:
        path = self.options["path"]
        return _DumpReader(path if ":" in path else f"file://{path}", int(self.options.get("partbytes", PART_BYTES)))


def load_bson_dump(spark: SparkSession, location: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """``_id, date`` and the eight channels of every document in the dump file at ``location``.

    ``location`` is a path or an address that all executors can open.  Ids of the database's own
    kind become hex text; missing fields are null; repeated documents stay repeated.  A file that
    ends inside a document is an error, and so is a channel that holds anything but a number.
    """
    spark.dataSource.register(BsonDump)
    return spark.read.format("bson_dump").option("partBytes", part_bytes).load(location)
