"""Property tests: the snapshot and validation against brute force on generated odd rows."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ripewatch.operators.snapshot import snapshot_readings, validate_readings
from ripewatch.sources.schemas import CHANNELS, READINGS

T0 = dt.datetime(2024, 1, 1)
values = st.sampled_from([None, float("nan"), float("inf"), -float("inf"), -1.5, 0.0, 1.0, 65535.0])
times = st.sampled_from([None, T0, T0 + dt.timedelta(seconds=1), T0 + dt.timedelta(days=1)])
texts = st.sampled_from([None, "", "a", "b", " b", "B", "é"])
row = st.tuples(
    st.sampled_from(["x", "y", "Y", " y"]),                   # _id: case and spaces matter
    times,
    *[values for _ in CHANNELS],
    texts,                                                     # device
    st.sampled_from([T0, T0 + dt.timedelta(hours=1)]),        # ingested_at, never null
    texts,                                                     # firmware
    texts,                                                     # note
)


def key(v):
    if v is None:
        return (0,)
    if isinstance(v, float) and math.isnan(v):
        return (2,)
    return (1, v)


def brute_snapshot(rows):
    best = {}
    order = [11, 1, *range(2, 10), 10, 12, 13]   # ingested_at, date, channels, device, firmware, note
    for r in rows:
        k = tuple(key(r[i]) for i in order)
        if r[0] not in best or k > best[r[0]][0]:
            best[r[0]] = (k, r)
    return {i: b[1] for i, b in best.items()}


def same(a, b):
    return all((x is None and y is None) or x == y
               or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
               for x, y in zip(a, b))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=25))
def test_snapshot_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, READINGS)
    got = {r["_id"]: tuple(r[c] for c in READINGS.fieldNames()) for r in snapshot_readings(df).collect()}
    want = brute_snapshot(rows)
    assert set(got) == set(want)
    for i, r in want.items():
        assert same(got[i], r), (got[i], r)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=25))
def test_validation_partitions_the_rows(spark, rows):
    df = spark.createDataFrame(rows, READINGS)
    got = sorted((r["_id"], r["reason"]) for r in validate_readings(df).collect())
    want = []
    for r in rows:
        for c, v in zip(CHANNELS, r[2:10]):
            fault = ("null" if v is None else "nan" if math.isnan(v)
                     else "infinite" if math.isinf(v) else None)
            if fault:
                want.append((r[0], f"{c}:{fault}"))
                break
    assert got == sorted(want)


ops = st.sampled_from(["insert", "update", "replace", "delete", "unknown"])
events = st.lists(st.tuples(st.integers(0, 12), ops, st.sampled_from(["x", "y", "z", "w"]),
                            st.sampled_from([0.0, 1.0, 2.5])), max_size=20)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=12), events)
def test_change_merge_matches_replay(spark, rows, evs):
    from ripewatch.operators.changes import apply_changes, current_documents
    from ripewatch.sources.schemas import READING_CHANGES
    # One event per change_id; a repeated id is a redelivered copy of the same event.
    by_id = {}
    for cid, op, _id, v in evs:
        by_id.setdefault(cid, (cid, op, _id, v))
    feed = []
    for cid, op, _id, v in by_id.values():
        vals = [None] * 8 if op == "delete" else [v] * 8
        feed.append((cid, op, _id, T0, None if op == "delete" else T0, *vals, "bx"))
    feed = feed + feed[:3]
    state = {i: r[2] for i, r in brute_snapshot(rows).items()}        # _id -> C2H5OH
    for cid, op, _id, v in sorted(by_id.values()):
        if op == "delete":
            state.pop(_id, None)
        elif op != "unknown":
            state[_id] = v
    readings = spark.createDataFrame(rows, READINGS)
    changes = spark.createDataFrame(feed, READING_CHANGES)

    def as_dict(df):
        return {r["_id"]: r["C2H5OH"] for r in df.collect()}

    for got in (as_dict(apply_changes(snapshot_readings(readings), changes)),
                as_dict(current_documents(readings, changes))):
        assert set(got) == set(state)
        for k, v in state.items():
            assert (got[k] is None and v is None) or got[k] == v or (
                isinstance(v, float) and math.isnan(v) and math.isnan(got[k]))
