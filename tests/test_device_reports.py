"""Reports per sensor box and per rejection reason, on rows with answers checked by hand."""

from ripewatch.operators import scale
from ripewatch.operators import snapshot as S
from ripewatch.sources.schemas import CHANNELS
from tests.fixtures import CENTRES, SCALED, minutes, reading, readings_df

NAN, INF = float("nan"), float("inf")
REJECTED = [reading("bad", minutes(50), [NAN] + [1.0] * 7, device=" BX-0001 "),
            reading("bad", minutes(55), [NAN] + [1.0] * 7, device="bx-0002"),
            reading("r4", None, [1.0] * 7 + [INF], device=None)]


def test_quarantine_summary(spark):
    rows = S.quarantine_summary(readings_df(spark, extra=REJECTED)).collect()
    assert sorted(map(tuple, rows)) == [("C2H5OH:nan", 2, 1), ("NO2:infinite", 1, 1)]


def test_device_health(spark):
    found = {r["device"]: r for r in S.device_health(readings_df(spark, extra=REJECTED)).collect()}
    counts = {d: (r["readings"], r["documents"], r["rejected"]) for d, r in found.items()}
    assert counts == {"bx-0001": (5, 5, 1), "bx-0002": (1, 1, 1), None: (1, 1, 1)}
    assert (found["bx-0001"]["first_date"], found["bx-0001"]["last_date"]) == (minutes(0), minutes(50))
    assert found[None]["first_date"] is None


def test_select_features(spark):
    scaled = scale.minmax_scale(S.clean_readings(readings_df(spark)))
    found = scale.select_features(scale.assemble_features(scaled)).collect()
    assert sorted(list(r["features"]) for r in found) == sorted(SCALED.values())
