"""The refresh cycle and its steps on four hand-checkable readings, and its edge cases."""

import json
import math
import os

import pytest
from pyspark.ml import PipelineModel

from ripewatch.operators import bounds as B
from ripewatch.operators import kmeans as KM
from ripewatch.operators import pick, scale
from ripewatch.operators import snapshot as S
from ripewatch.plans import cycle as C
from ripewatch.plans import model_store as MS
from ripewatch.sources.records import read_records
from ripewatch.sources.schemas import CHANNELS, READINGS
from tests.fixtures import CENTRES, FOUR, SCALED, minutes, reading, readings_df


def clean_of(df):
    return S.clean_readings(S.snapshot_readings(df))


def test_scaling_is_exact(spark):
    scaled = {r["_id"]: [r[c] for c in CHANNELS]
              for r in scale.minmax_scale(clean_of(readings_df(spark))).collect()}
    assert scaled == SCALED


def test_fit_cost_and_predict(spark):
    clean = clean_of(readings_df(spark))
    model = KM.fit_kmeans(clean, B.collect_bounds(clean))
    assert [tuple(round(v, 12) for v in c) for c in model.centres] == list(CENTRES)
    cost = KM.cost(clean, model).first()
    assert cost["rows"] == 4 and math.isclose(cost["wssse"], 0.125, rel_tol=1e-12)
    pred = {r["_id"]: r["cluster"] for r in KM.predict(clean, model).collect()}
    assert pred == {"r1": 0, "r2": 0, "r3": 1, "r4": 1}
    sizes = {r["cluster"]: r["rows"] for r in KM.cluster_sizes(KM.predict(clean, model)).collect()}
    assert sizes == {0: 2, 1: 2}


def test_earliest_and_newest(spark):
    clean = clean_of(readings_df(spark))
    first = pick.pick_scaled(clean, CHANNELS).first()
    assert first["_id"] == "r3" and [first[c] for c in CHANNELS] == SCALED["r3"]
    assert pick.pick_scaled(clean, CHANNELS, newest=True).first()["_id"] == "r2"
    assert [pick.pick_reading(clean, newest=n).first()["_id"] for n in (False, True)] == ["r3", "r2"]


def test_date_ties_and_nulls(spark):
    rows = [("r1", minutes(0), FOUR[0][2]), *FOUR[1:]]
    clean = clean_of(readings_df(spark, rows))
    assert pick.pick_scaled(clean, CHANNELS).first()["_id"] == "r1"  # tie on date goes to the smaller _id
    rows = [*FOUR[:3], ("r4", None, FOUR[3][2])]
    clean = clean_of(readings_df(spark, rows))
    assert pick.pick_scaled(clean, CHANNELS).first()["_id"] == "r4"  # null date is the oldest
    assert pick.pick_scaled(clean, CHANNELS, newest=True).first()["_id"] == "r2"  # and never the newest


def test_run_cycle_publishes_and_rerun_replaces(spark, scratch):
    df = readings_df(spark)
    model_path = scratch + "/model"
    status = C.run_cycle(df, scratch + "/out", model_path, 7).collect()
    assert len(status) == 1
    row = status[0]
    assert (row["_id"], row["cluster"], row["training_rows"]) == ("r3", 1, 4)
    assert row["msg"] == C.DEFAULT_MESSAGE and row["type"] == model_path
    assert math.isclose(row["wssse"], 0.125, rel_tol=1e-12)
    first_uid = MS.load_registered(spark, scratch + "/out/models", model_path).uid
    C.run_cycle(df, scratch + "/out", model_path, 7)
    models = read_records(spark, scratch + "/out/models", "run_id").collect()
    assert len(models) == 1 and models[0]["uid"] != first_uid
    assert models[0]["filePath"] == model_path
    assert MS.load_registered(spark, scratch + "/out/models", model_path).uid == models[0]["uid"]
    assert read_records(spark, scratch + "/out/status", "run_id").count() == 1


def test_custom_messages(spark, scratch):
    # Made-up message texts, kept exactly as given (spaces and case).
    msgs = {1: "  Cluster ONE ", 5: "unused"}
    row = C.run_cycle(readings_df(spark), scratch + "/out", scratch + "/m", 1, messages=msgs).first()
    assert row["msg"] == "  Cluster ONE "


def test_saved_model_scales_itself_without_clipping(spark, scratch):
    clean = clean_of(readings_df(spark))
    model = KM.fit_kmeans(clean, B.collect_bounds(clean))
    MS.save_model(spark, model, scratch + "/m")
    loaded = MS.load_model(spark, scratch + "/m")
    assert loaded.centres == model.centres and loaded.uid == model.uid
    new = readings_df(spark, [("n1", minutes(40), [26.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 144.0])])
    scaled = loaded.pipeline.stages[0].transform(new).first()
    assert scaled["scaled_C2H5OH"] == 2.0
    a = {r["_id"]: r["cluster"] for r in KM.predict(clean, model).collect()}
    b = {r["_id"]: r["cluster"] for r in KM.predict(clean, loaded).collect()}
    mllib = loaded.pipeline.transform(clean).select("_id", "prediction").collect()
    index = {i: loaded.centres.index(tuple(float(v) for v in c))
             for i, c in enumerate(loaded.kmeans.clusterCenters())}
    assert a == b == {r["_id"]: index[r["prediction"]] for r in mllib}


def test_second_save_replaces_first(spark, scratch):
    clean = clean_of(readings_df(spark))
    one = KM.fit_kmeans(clean, B.collect_bounds(clean))
    two = KM.fit_kmeans(clean, B.collect_bounds(clean), k=3)
    for run, model in enumerate((one, two)):
        MS.register_model(spark, scratch + "/models", run, scratch + "/m", model.uid,
                          MS.save_model(spark, model, scratch + "/m"))
    loaded = MS.load_registered(spark, scratch + "/models", scratch + "/m")
    assert loaded.uid == two.uid != one.uid and len(loaded.centres) == 3
    assert loaded.bounds.upper == two.bounds.upper and loaded.bounds.channels == CHANNELS
    # The first model is still there, in the layout that Spark's own loader reads.
    assert PipelineModel.load(scratch + "/m").stages[-1].uid == one.uid


def test_registered_model_must_be_the_one_recorded(spark, scratch):
    clean = clean_of(readings_df(spark))
    model = KM.fit_kmeans(clean, B.collect_bounds(clean))
    with pytest.raises(LookupError, match="no model"):
        MS.load_registered(spark, scratch + "/models", scratch + "/m")
    MS.save_model(spark, model, scratch + "/m")
    MS.register_model(spark, scratch + "/models", 1, scratch + "/m", "kmeans_other")
    with pytest.raises(ValueError, match=f"{model.uid}.*kmeans_other"):
        MS.load_registered(spark, scratch + "/models", scratch + "/m")
    with pytest.raises(LookupError, match="no model"):
        MS.load_registered(spark, scratch + "/models", scratch + "/other")


def test_columns_bound_by_name(spark):
    df = readings_df(spark)
    shuffled = df.select("note", "NO2", "_id", *reversed(CHANNELS[:-1]), "date", "device",
                         "ingested_at", "firmware")
    a = sorted(scale.minmax_scale(clean_of(df)).collect())
    b = sorted(scale.minmax_scale(clean_of(shuffled.select(*READINGS.fieldNames()))).collect())
    assert a == b


def test_constant_channel_is_an_error_naming_it(spark):
    rows = [(i, d, v[:4] + [5.0] + v[5:]) for i, d, v in FOUR]
    clean = clean_of(readings_df(spark, rows))
    bounds = B.collect_bounds(clean)
    scaled = scale.minmax_scale(clean, bounds)
    assert all(r["CO"] is None for r in scaled.collect())
    assert all(r["features"] is None for r in scale.assemble_features(scaled).collect())
    with pytest.raises(B.CannotFit, match="CO"):
        KM.fit_kmeans(clean, bounds)
    one = clean_of(readings_df(spark, FOUR[:1]))
    with pytest.raises(B.CannotFit, match="constant"):
        KM.fit_kmeans(one, B.collect_bounds(one))


def test_invalid_rows_are_quarantined_not_trained(spark, scratch):
    bad = [reading("bad-nan", minutes(50), [float("nan")] + [1.0] * 7),
           reading("bad-inf", minutes(51), [1.0] * 3 + [float("-inf")] + [1.0] * 4),
           reading("bad-null", None, [1.0] * 7 + [None])]
    df = readings_df(spark, extra=bad)
    reasons = {r["_id"]: r["reason"] for r in S.validate_readings(df).collect()}
    assert reasons == {"bad-nan": "C2H5OH:nan", "bad-inf": "CH4:infinite", "bad-null": "NO2:null"}
    row = C.run_cycle(df, scratch + "/out", scratch + "/m", 1).first()
    assert (row["_id"], row["training_rows"]) == ("r3", 4)
    assert read_records(spark, scratch + "/out/quarantine", "run_id").count() == 3


def test_latest_version_of_a_document_wins(spark):
    base = reading("d1", minutes(0), [1.0] * 8, ingested=minutes(1))
    later = reading("d1", minutes(0), [2.0] * 8, ingested=minutes(2))
    same_time_nan = reading("d1", minutes(0), [2.0] * 7 + [float("nan")], ingested=minutes(2))
    same_time_null = reading("d1", minutes(0), [2.0] * 7 + [None], ingested=minutes(2))
    df = spark.createDataFrame([base, later, same_time_null, same_time_nan, later], READINGS)
    snap = S.snapshot_readings(df).collect()
    assert len(snap) == 1 and math.isnan(snap[0]["NO2"])  # NaN ranks highest, null lowest
    # A document whose latest version is invalid is not trained, even if an older one was valid.
    assert S.clean_readings(S.snapshot_readings(df)).count() == 0


def test_no_rows(spark):
    empty = spark.createDataFrame([], READINGS)
    mins = B.column_min(clean_of(empty)).collect()
    assert len(mins) == 1 and all(v is None for v in mins[0])
    bounds = B.channel_bounds(clean_of(empty)).collect()
    assert len(bounds) == 8 and all(r["rows"] == 0 and r["lo"] is None for r in bounds)
    with pytest.raises(B.CannotFit, match="no readings"):
        KM.fit_kmeans(clean_of(empty), B.collect_bounds(clean_of(empty)))
    assert pick.pick_scaled(clean_of(empty), CHANNELS).count() == 0


def test_cost_equals_independent_sum_on_real_rows(spark):
    from ripewatch.sources.tables import read_table
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    clean = clean_of(read_table(spark, root, "readings"))
    bounds = B.collect_bounds(clean)
    model = KM.fit_kmeans(clean.repartition(3), bounds)
    rows = scale.minmax_scale(clean, bounds).collect()
    total = 0.0
    pred = {r["_id"]: (r["cluster"], r["sq_dist"]) for r in KM.predict(clean, model).collect()}
    for r in rows:
        x = [r[c] for c in CHANNELS]
        assert all(0.0 <= v <= 1.0 for v in x)
        d = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in model.centres]
        k, sq = pred[r["_id"]]
        assert math.isclose(sq, min(d), rel_tol=1e-9, abs_tol=1e-15)
        assert d[k] <= min(d) + 1e-12  # no other centre is strictly nearer
        total += min(d)
    assert math.isclose(KM.cost(clean, model).first()["wssse"], total, rel_tol=1e-9)
    assert all(0.0 <= v <= 1.0 for c in model.centres for v in c)


def test_on_invalid_error_and_channel_subset(spark, scratch):
    bad = [reading("bad", minutes(50), [1.0] * 7 + [float("inf")])]
    with pytest.raises(ValueError, match="bad"):
        C.run_cycle(readings_df(spark, extra=bad), scratch + "/o1", scratch + "/m1", 1,
                    on_invalid="error")
    # Clustering on two channels only: the missing NO2 of reading x no longer matters.
    extra = [reading("x", minutes(60), [14.0] * 7 + [None])]
    row = C.run_cycle(readings_df(spark, extra=extra), scratch + "/o2", scratch + "/m2", 1,
                      channels=["C2H5OH", "C3H8"]).first()
    assert row["training_rows"] == 5 and row["_id"] == "r3"


def test_command_line_cycle(spark, scratch):
    from ripewatch.__main__ import main
    readings_df(spark).write.parquet(scratch + "/src")
    assert main(["cycle", "--source", scratch + "/src", "--out", scratch + "/out",
                 "--model", scratch + "/model", "--run-id", "5"]) == 0
    status = read_records(spark, scratch + "/out/status", "run_id").collect()
    assert [(r["run_id"], r["_id"], r["cluster"]) for r in status] == [(5, "r3", 1)]
    assert len(PipelineModel.load(scratch + "/model").stages) == 3
    assert os.listdir(scratch + "/out/work") == []  # the run's snapshot is gone


def test_command_line_cycle_on_an_exported_collection(spark, scratch):
    from ripewatch.__main__ import main

    def wrapped(value, i):
        return [value, {"$numberDouble": str(value)}, {"$numberInt": str(int(value))}, {"$numberLong": str(int(value))}][i % 4]
    os.makedirs(scratch + "/db/rawData")
    with open(scratch + "/db/rawData/part.json", "w") as file:
        for n, (i, date, values) in enumerate(FOUR):
            file.write(json.dumps({"note": None, **{c: wrapped(v, n + k) for k, (c, v) in enumerate(zip(CHANNELS, values))},
                                   "date": {"$date": date.isoformat() + ".000Z"}, "_id": {"$oid": i},
                                   "ingested_at": date.isoformat() + ".000001Z"}) + "\n")
    args = ["cycle", "--format", "extended-json", "--source", scratch + "/db", "--collection", "rawData",
            "--out", scratch + "/out", "--model", scratch + "/model", "--run-id", "3"]
    assert main(args) == 0
    row = C.read_status(spark, scratch + "/out/status", 3).first()
    assert (row["_id"], row["date"], row["cluster"], row["training_rows"]) == ("r3", minutes(0), 1, 4)
    with open(scratch + "/db/rawData/more.json", "w") as file:
        file.write('{"_id": {"$oid": "x"}, "CO": "high"}\n')
    with pytest.raises(Exception, match="'CO' holds high"):
        main(args)


def test_failed_save_raises_and_keeps_the_previous_model(spark, scratch, monkeypatch):
    clean = clean_of(readings_df(spark))
    first = KM.fit_kmeans(clean, B.collect_bounds(clean))
    MS.save_model(spark, first, scratch + "/m")
    second = KM.fit_kmeans(clean, B.collect_bounds(clean), k=3)

    def broken_writer():
        raise OSError("disk full")   # a write error, made up for the test

    monkeypatch.setattr(second.pipeline, "write", broken_writer)
    with pytest.raises(OSError, match="disk full"):
        MS.save_model(spark, second, scratch + "/m")
    assert MS.load_model(spark, scratch + "/m").uid == first.uid
