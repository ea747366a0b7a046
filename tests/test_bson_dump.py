"""The binary dump reader on a small dump that the test writes byte by byte."""

import datetime as dt
import math
import random
import struct

import pytest

from ripewatch.sources.bson_dump import load_bson_dump
from ripewatch.sources.schemas import CHANNELS

T0 = dt.datetime(2024, 5, 1, 12)


def element(name, kind, raw):
    return bytes([kind]) + name.encode() + b"\0" + raw


def document(fields):
    body = b"".join(fields)
    return struct.pack("<i", len(body) + 5) + body + b"\0"


def text(value):
    raw = value.encode() + b"\0"
    return struct.pack("<i", len(raw)) + raw


def number(name, value):
    if value is None:
        return element(name, 0x0A, b"")
    if isinstance(value, float):
        return element(name, 0x01, struct.pack("<d", value))
    return element(name, 0x10, struct.pack("<i", value)) if abs(value) < 2 ** 31 else element(
        name, 0x12, struct.pack("<q", value))


def dump_and_rows():
    """Documents with all kinds of numbers, fields in any order and others between them."""
    rng = random.Random(11)
    out, rows = b"", []
    for i in range(600):
        values = [rng.choice([0.5, 7, -3, 2 ** 40, math.inf, None, 65535]) for _ in CHANNELS]
        named = rng.random() < 0.2
        _id = f"id é {i}" if named else f"{i:024x}"
        date = T0 + dt.timedelta(milliseconds=rng.randint(-10 ** 12, 10 ** 12))
        ms = (date - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
        fields = [element("_id", 2, text(_id)) if named else element("_id", 7, bytes.fromhex(_id)),
                  element("date", 9, struct.pack("<q", ms)), *map(number, CHANNELS, values),
                  element("note", 2, text("x\0\0\x10" * rng.randint(0, 60))), element("ok", 8, b"\1"),
                  element("tags", 4, document([element("0", 2, text("a"))])), element("re", 0x0B, b"a.*\0i\0")]
        rng.shuffle(fields)
        missing = rng.random() < 0.1
        if missing:
            fields = [f for f in fields if b"NO2\0" not in f[:5]]
            values[-1] = None
        out += document(fields)
        rows.append((_id, date, *(None if v is None else float(v) for v in values)))
    return out + out[:len(out)], rows * 2


def write(path, data):
    with open(path, "wb") as file:
        file.write(data)
    return path


def test_any_number_of_parts_gives_the_same_rows(spark, scratch):
    data, rows = dump_and_rows()
    path = write(scratch + "/rawData.bson", data)

    def order(row):
        return [(v is not None, v) for v in row]
    for part_bytes in (len(data) + 1, len(data) // 7, 1009):
        got = load_bson_dump(spark, path, part_bytes)
        assert got.rdd.getNumPartitions() == -(-len(data) // part_bytes)
        assert sorted(map(tuple, got.collect()), key=order) == sorted(rows, key=order)
    assert load_bson_dump(spark, write(scratch + "/none.bson", b"")).count() == 0


@pytest.mark.parametrize("damage, message", [
    (lambda d: d[:-3], "ends inside"),
    (lambda d: d + document([element("CO", 2, text("high"))]), "'CO' holds text")])
def test_damaged_dumps_are_errors(spark, scratch, damage, message):
    path = write(scratch + "/rawData.bson", damage(dump_and_rows()[0]))
    with pytest.raises(Exception, match=message):
        load_bson_dump(spark, path).collect()
