"""Change-feed merge (batch and stream), stream ingest and the streaming refresh."""

import datetime as dt
import os
import random
import tempfile


from ripewatch.operators.changes import apply_changes
from ripewatch.operators.snapshot import snapshot_readings
from ripewatch.plans import cycle as C
from ripewatch.sources.schemas import READING_CHANGES, READINGS
from ripewatch.streaming import changes as CS
from ripewatch.streaming import ingest, refresh
from ripewatch.streaming.sources import changes_stream, readings_stream, run_to_end
from tests.fixtures import FOUR, T0, reading, readings_df


def event(cid, op, _id, v=None):
    vals = [None] * 8 if op == "delete" else [float(v)] * 8
    date = None if op == "delete" else T0 + dt.timedelta(minutes=cid)
    return (cid, op, _id, T0 + dt.timedelta(minutes=cid), date, *vals,
            None if op == "delete" else "bx-0002")


BASE = [reading("a", T0, [1.0] * 8), reading("b", T0, [2.0] * 8), reading("c", T0, [3.0] * 8)]
EVENTS = [
    event(5, "update", "a", 10),
    event(3, "update", "a", 9),        # older than 5: loses whatever the arrival order
    event(4, "delete", "b"),
    event(2, "update", "b", 20),       # older than the delete: b stays deleted
    event(6, "insert", "d", 40),
    event(6, "insert", "d", 40),       # redelivered copy
    event(7, "delete", "zz"),          # delete of a document that never existed
    event(8, "replace", "c", 30),
    event(9, "whatever", "c", 99),     # unknown op: ignored
]
EXPECTED = {"a": 10.0, "c": 30.0, "d": 40.0}


def docs(df):
    return {r["_id"]: r["C2H5OH"] for r in df.collect()}


def test_apply_changes(spark):
    snap = snapshot_readings(spark.createDataFrame(BASE, READINGS))
    ch = spark.createDataFrame(EVENTS, READING_CHANGES)
    merged = apply_changes(snap, ch)
    assert docs(merged) == EXPECTED
    # Applying the feed a second time changes nothing.
    assert docs(apply_changes(merged, ch)) == EXPECTED


def _land(spark, rows, schema, files):
    folder = tempfile.mkdtemp(prefix="ripewatch-land-")
    for i, part in enumerate(files):
        spark.createDataFrame([rows[j] for j in part], schema).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))
    return folder


def test_change_stream_any_split_and_replay(spark, scratch):
    rnd = random.Random(7)
    for trial in range(2):
        order = list(range(len(EVENTS)))
        rnd.shuffle(order)
        files = [order[:3], order[3:5], order[5:]]
        landing = _land(spark, EVENTS, READING_CHANGES, files)
        table = CS.DocumentTable(f"{scratch}/t{trial}")
        CS.create(table, snapshot_readings(spark.createDataFrame(BASE, READINGS)))
        stream = changes_stream(spark, landing + "/*", max_files_per_trigger=1)
        run_to_end(CS.start_change_stream(stream, table))
        assert docs(CS.read_current(spark, table)) == EXPECTED
        # A replayed batch rewrites its own log entry and changes nothing.
        one = spark.createDataFrame([EVENTS[i] for i in files[1]], READING_CHANGES)
        CS.store_changes(one, table, 1)
        assert docs(CS.read_current(spark, table)) == EXPECTED
        # Compaction keeps tombstones: a late old update of b stays without effect.
        CS.compact(spark, table, 2)
        CS.store_changes(spark.createDataFrame([event(1, "update", "b", 1)], READING_CHANGES),
                         table, 3)
        assert docs(CS.read_current(spark, table)) == EXPECTED


def test_ingest_keeps_every_row_once(spark, scratch):
    # Includes an identical repeated row, a late row and an invalid row.
    rows = [reading("x", T0, [1.0] * 8), reading("x", T0, [1.0] * 8),
            reading("late", T0 - dt.timedelta(days=3), [2.0] * 8, ingested=T0),
            reading("bad", None, [None] * 8)]
    landing = _land(spark, rows, READINGS, [[0], [1, 2], [3]])
    history = scratch + "/history"
    run_to_end(ingest.start_ingest(readings_stream(spark, landing + "/*", max_files_per_trigger=1),
                                   history, scratch + "/ckpt"))
    got = ingest.read_history(spark, history)
    assert got.columns == [*READINGS.fieldNames(), "batch_id"]
    assert sorted(got.drop("batch_id").collect()) == sorted(
        spark.createDataFrame(rows, READINGS).collect())
    assert sorted(r[0] for r in got.select("batch_id").distinct().collect()) == [0, 1, 2]
    ingest.store_batch(spark.createDataFrame([rows[1], rows[2]], READINGS), history, 1)
    assert got.count() == 4


def test_refresh_stream_matches_batch_cycle(spark, scratch):
    df_rows = [reading(i, d, v) for i, d, v in FOUR]
    landing = _land(spark, df_rows, READINGS, [[0], [1, 2], [3]])
    layout = refresh.RefreshLayout(scratch + "/refresh")
    stream = readings_stream(spark, landing + "/*", max_files_per_trigger=1)
    run_to_end(refresh.start_refresh(stream, layout))
    status = spark.read.parquet(layout.cycle.status)
    # The first batch (one reading, every channel constant) is stored but not fitted.
    assert sorted(r[0] for r in status.select("run_id").distinct().collect()) == [1, 2]
    final = refresh.latest_status(spark, layout).first()
    batch = C.run_cycle(readings_df(spark), scratch + "/batch", scratch + "/bm", 1).first()
    for c in ("type", "msg", "_id", "date", "training_rows"):
        if c != "type":
            assert final[c] == batch[c]
    assert final["cluster"] == batch["cluster"] and abs(final["wssse"] - batch["wssse"]) < 1e-12
    assert refresh.duplicate_runs(spark, layout).first()[0] == 0
    # Replaying the last batch replaces its records and adds no history.
    refresh.refresh_batch(layout)(spark.createDataFrame([df_rows[3]], READINGS), 2)
    assert ingest.read_history(spark, layout.history).count() == 4
    assert refresh.duplicate_runs(spark, layout).first()[0] == 0


def test_refresh_driven_by_changes_equals_the_batch_cycle(spark, scratch):
    rows = [reading(i, d, v) for i, d, v in FOUR]
    events = [(n, op, i, T0, None if op == "delete" else T0 + dt.timedelta(minutes=n), *(
        [None] * 8 if op == "delete" else [float(n + k) for k in range(8)]), None)
        for n, (op, i) in enumerate([("update", "r1"), ("insert", "new"), ("delete", "r3"), ("update", "r1")])]
    landing = _land(spark, events, READING_CHANGES, [[3], [0, 1, 1], [2]])
    layout = refresh.RefreshLayout(scratch + "/refresh", scratch + "/model")
    table = CS.DocumentTable(scratch + "/documents")
    CS.create(table, snapshot_readings(spark.createDataFrame(rows, READINGS)))
    stream = changes_stream(spark, landing + "/*", max_files_per_trigger=1)
    run_to_end(refresh.start_changes_refresh(stream, layout, table))
    final = refresh.latest_status(spark, layout).first()
    batch = C.run_cycle(spark.createDataFrame(rows, READINGS), scratch + "/batch", scratch + "/bm", 1,
                        changes=spark.createDataFrame(events, READING_CHANGES)).first()
    assert final["type"] == scratch + "/model"
    assert [final[c] for c in ("msg", "_id", "date", "training_rows")] == [
        batch[c] for c in ("msg", "_id", "date", "training_rows")]
    before = CS.read_current(spark, table).collect()
    refresh.changes_batch(layout, table)(spark.createDataFrame(events[2:3], READING_CHANGES), 2)
    assert CS.read_current(spark, table).collect() == before
    assert refresh.duplicate_runs(spark, layout).first()[0] == 0


def test_refresh_before_anything_is_published(spark, scratch):
    landing = _land(spark, [reading(*FOUR[0])], READINGS, [[0]])
    layout = refresh.RefreshLayout(scratch + "/refresh", scratch + "/models/fresh")
    run_to_end(refresh.start_refresh(readings_stream(spark, landing + "/*"), layout))
    none = refresh.latest_status(spark, layout)  # one reading can't be scaled
    assert none.columns == list(C.CYCLE_COLUMNS) and none.count() == 0
    for batch_id in (1, 2):
        refresh.refresh_batch(layout)(readings_df(spark, FOUR[1:3]), batch_id)
    assert refresh.latest_status(spark, layout).first()["type"] == scratch + "/models/fresh"


def test_one_shuffle_merge_equals_snapshot_then_merge(spark):
    from ripewatch.operators.changes import current_documents
    from ripewatch.sources.tables import read_table
    for folder in ("sf0.001", "odd"):
        root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        r, ch = read_table(spark, root, "readings"), read_table(spark, root, "reading_changes")
        a = apply_changes(snapshot_readings(r), ch)
        b = current_documents(r, ch)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Hand-built: an older exported version, a newer one, then events.
    base = [reading("a", T0, [1.0] * 8, ingested=T0), reading("a", T0, [5.0] * 8,
                                                              ingested=T0 + dt.timedelta(1))]
    r = spark.createDataFrame(base + BASE[1:], READINGS)
    ch = spark.createDataFrame(EVENTS[2:], READING_CHANGES)
    assert docs(current_documents(r, ch)) == {"a": 5.0, "c": 30.0, "d": 40.0}


def test_model_scores_batch_and_stream_alike(spark, scratch):
    from ripewatch.operators import bounds as B
    from ripewatch.operators import kmeans as KM
    from ripewatch.operators.snapshot import clean_readings
    from ripewatch.plans import model_store as MS
    from ripewatch.streaming.scoring import start_model_scoring
    rows = [reading(i, d, v) for i, d, v in FOUR]
    clean = clean_readings(snapshot_readings(spark.createDataFrame(rows, READINGS)))
    MS.save_model(spark, KM.fit_kmeans(clean, B.collect_bounds(clean)), scratch + "/m")
    model = MS.load_model(spark, scratch + "/m")
    extra = [reading("far", T0, [100.0] * 8),     # outside the training bounds, not clipped
             reading("nan", T0, [float("nan")] + [1.0] * 7)]
    landing = _land(spark, rows + extra, READINGS, [[0, 4], [1, 2], [3, 5]])
    stream = readings_stream(spark, landing + "/*", max_files_per_trigger=1)
    run_to_end(start_model_scoring(stream, model, scratch + "/scores", scratch + "/ckpt"))
    streamed = sorted(spark.read.parquet(scratch + "/scores").collect())
    batch = sorted(KM.predict(spark.createDataFrame(rows + extra, READINGS), model).collect())
    assert streamed == batch and len(batch) == 6
    assert [r["cluster"] for r in batch if r["_id"] == "nan"] == [None]


def test_history_compaction_keeps_every_row(spark, scratch):
    rows = [reading(f"h{i}", T0 + dt.timedelta(minutes=i), [float(i)] * 8) for i in range(6)]
    history = scratch + "/history"
    for b in range(3):
        ingest.store_batch(spark.createDataFrame(rows[2 * b:2 * b + 2], READINGS), history, b)
    before = sorted(ingest.read_history(spark, history).collect())
    ingest.compact_history(spark, history, 1)
    assert sorted(ingest.read_history(spark, history).collect()) == before
    # A later compaction, and a replayed batch after the compacted range, still read the same.
    ingest.compact_history(spark, history, 2)
    ingest.store_batch(spark.createDataFrame(rows[4:6], READINGS), history, 2)
    assert sorted(ingest.read_history(spark, history).collect()) == before
    ingest.store_batch(spark.createDataFrame(rows[:1], READINGS), history, 3)
    assert ingest.read_history(spark, history).count() == 7


def test_refresh_with_compaction_equals_without(spark, scratch):
    df_rows = [reading(i, d, v) for i, d, v in FOUR]
    landing = _land(spark, df_rows, READINGS, [[0], [1, 2], [3]])
    layout = refresh.RefreshLayout(scratch + "/refresh")
    stream = readings_stream(spark, landing + "/*", max_files_per_trigger=1)
    run_to_end(refresh.start_refresh(stream, layout, process=refresh.refresh_batch(layout, 1)))
    final = refresh.latest_status(spark, layout).first()
    assert (final["_id"], final["training_rows"], final["cluster"]) == ("r3", 4, 1)
    assert ingest.read_history(spark, layout.history).count() == 4
