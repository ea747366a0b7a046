"""Archived-model scoring, the as-of lookup, registry audits and the loaders."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ripewatch.operators import registry as RG
from ripewatch.sources.collection import load_collection
from ripewatch.sources.json_export import load_json_export
from ripewatch.sources.schemas import CHANNELS, MODEL_CENTRES, MODEL_LOG, SAVED_MODELS, STATUS_LOG
from ripewatch.sources.tables import read_table
from tests.fixtures import T0

DATA = os.environ["TEST_DATA_DIR"]


def at(h):
    return T0 + dt.timedelta(hours=h)


MODEL_ROWS = [
    # uid, filePath, saved_at, k, maxIter, seed, tol, initSteps, initMode, channels, lower, upper
    ("m1", "p/a", at(1), 2, 20, 1, 1e-4, 2, "k-means||", list(CHANNELS), [0.0] * 8, [10.0] * 8),
    ("m2", "p/a", at(5), 2, 20, 1, 1e-4, 2, "k-means||", list(reversed(CHANNELS)),
     [0.0] * 8, [20.0] * 8),
    ("m3", "p/b", at(5), 2, 20, 1, 1e-4, 2, "k-means||", list(CHANNELS), [0.0] * 8,
     [0.0] + [10.0] * 7),                                            # a constant channel
    ("m4", "p/b", None, 2, 20, 1, 1e-4, 2, "k-means||", list(CHANNELS), [0.0] * 8, [10.0] * 8),
    ("m5", "p/c", at(9), 3, 20, 1, 1e-4, 2, "k-means||", list(CHANNELS), [0.0] * 8, [10.0] * 8),
]
CENTRE_ROWS = [
    ("m1", 0, [0.0] * 8), ("m1", 1, [1.0] * 8), ("m1", 1, [1.0] * 8),
    ("m2", 0, [0.5] * 8), ("m2", 1, [0.25] * 4 + [0.75] * 4),
    ("m3", 0, [0.0] * 8), ("m4", 0, [0.0] * 8),
    ("m5", 2, [0.4] * 8),                                            # fewer centres than k
]


def archive(spark):
    return (spark.createDataFrame(MODEL_ROWS, SAVED_MODELS),
            spark.createDataFrame(CENTRE_ROWS, MODEL_CENTRES))


def brute_score(values, channels, lower, upper, centres):
    scaled = []
    for ch, lo, hi in zip(channels, lower, upper):
        if hi == lo:
            return None
        scaled.append((values[ch] - lo) / (hi - lo))
    if not centres:
        return None
    best = None
    for idx, c in sorted(centres):
        d = 0.0
        for x, y in zip(scaled, c):
            d = d + (x - y) * (x - y)
        if best is None or d < best[1]:
            best = (idx, d)
    return best


def logs(spark):
    ml = [
        (1, "p/a", "u1", at(1), 500), (1, "p/a", "u1", at(1.1), 200),       # retried, then ok
        (2, "p/a", "u2", at(2), None), (2, "p/a", "u2", at(2), 503),        # never ok, same time
        (2, "p/a", "u2", at(2), 503),                                       # exact copy
        (3, "p/a/", "u3", at(3), 200),                                      # another path spelling
        (4, "p/a", "u4", at(4), 200), (4, "p/a", "u4", at(4), 200),
    ]
    sl = [
        (1, "p/a", "ok", at(1.2), 200), (1, "p/a", "ok", at(1.2), 200),     # repeated post
        (2, "p/a", None, at(2.5), 200), (4, "p/a", " Odd  ", at(4), 500),
        (5, "p/z", "x", at(6), 200),
    ]
    return spark.createDataFrame(ml, MODEL_LOG), spark.createDataFrame(sl, STATUS_LOG)


def test_load_collection_casts_numbers_and_rejects_text(spark, scratch):
    df = read_table(spark, os.path.join(DATA, "sf0.001"), "readings")
    as_int = df.withColumn("CO", F.col("CO").try_cast("int")).select("note", *df.columns[:-1])
    as_int.write.parquet(scratch + "/ints")
    loaded = load_collection(spark, scratch + "/ints")
    assert loaded.columns == ["_id", "date", *CHANNELS]
    assert dict(loaded.dtypes)["CO"] == "double"
    df.withColumn("CO", F.col("CO").cast("string")).write.parquet(scratch + "/text")
    with pytest.raises(TypeError, match="CO"):
        load_collection(spark, scratch + "/text")


def test_json_export_unwraps(spark, scratch):
    # Made-up export lines in the extended-JSON shape, fields in any order.
    lines = [
        '{"date": {"$date": "2024-01-01T00:00:00.123Z"}, "_id": {"$oid": "abc"}, "C2H5OH": 1.5, '
        '"C3H8": {"$numberDouble": "NaN"}, "C4H10": {"$numberDouble": "Infinity"}, '
        '"CH4": {"$numberDouble": "-Infinity"}, "CO": 2, "H2": null, "NH3": -3.25, "NO2": 65535, '
        '"extra": {"nested": 1}}',
        '{"_id": {"$oid": "def"}, "date": null, "C2H5OH": 1e-3, "C3H8": 1, "C4H10": 1, "CH4": 1, '
        '"CO": 1, "H2": 1, "NH3": 1, "NO2": 1}',
    ]
    path = scratch + "/export.json"
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = {r["_id"]: r for r in load_json_export(spark, path).collect()}
    a = rows["abc"]
    assert a["date"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert a["C2H5OH"] == 1.5 and math.isnan(a["C3H8"]) and a["C4H10"] == math.inf
    assert a["CH4"] == -math.inf and a["CO"] == 2.0 and a["H2"] is None and a["NO2"] == 65535.0
    assert rows["def"]["date"] is None and rows["def"]["C2H5OH"] == 0.001


def test_live_collection_reader_declares_its_schema(spark, scratch):
    from ripewatch.sources.collection import load_live_collection
    # No document database here: a Parquet folder stands in for the connector's source,
    # reached through the same options-and-format path.
    source = read_table(spark, os.path.join(DATA, "sf0.001"), "readings")
    source.write.parquet(scratch + "/coll")
    df = load_live_collection(spark, "db-uri-for-test", "freshness", "rawData", fmt="parquet",
                              path=scratch + "/coll")
    assert df.columns == ["_id", "date", *CHANNELS] and df.count() == source.count()


def test_unknown_model_is_an_error(spark):
    from ripewatch.plans import jobs
    with pytest.raises(ValueError, match="no-such-model"):
        jobs.score_readings_saved_model(spark, os.path.join(DATA, "sf0.001"), uid="no-such-model")


def test_late_readings_against_brute_force(spark):
    from ripewatch.operators.lateness import late_readings
    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 1)

    def t(minutes):
        return base + dt.timedelta(minutes=minutes)

    cuts = [t(30), t(31), t(59), t(60), t(200)]          # several runs in one hour
    ml = [(i, "p", "u", c, 200) for i, c in enumerate(cuts)]
    sl = [(0, "p", "m", t(10), 200)]                      # run 0 posted its status first
    rows = []
    for k in range(300):
        date = None if k % 37 == 0 else t(rnd.randint(0, 240))
        ing = t(rnd.randint(0, 260))                      # sometimes before date: clock ahead
        if k % 11 == 0 and date is not None:
            ing = cuts[k % len(cuts)]                     # exactly at a cutoff
        if k % 13 == 0:
            date = cuts[k % len(cuts)]
        rows.append((f"r{k}", date, *[1.0] * 8, "bx", ing, "fw", None))
    from ripewatch.sources.schemas import READINGS
    got = {r["run_id"]: (r["taken_before"], r["missed"]) for r in late_readings(
        spark.createDataFrame(rows, READINGS), spark.createDataFrame(ml, MODEL_LOG),
        spark.createDataFrame(sl, STATUS_LOG)).collect()}
    first = {i: c for i, _, _, c, _ in ml}
    first[0] = min(first[0], t(10))
    want = {}
    for run, cut in first.items():
        taken = [r for r in rows if r[1] is not None and r[1] <= cut]
        want[run] = (len(taken), sum(1 for r in taken if r[11] > cut))
    assert got == want
