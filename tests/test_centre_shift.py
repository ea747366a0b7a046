"""Centre shifts between consecutive models, on rows with answers known by hand."""

import datetime as dt
import os

from ripewatch.operators.centre_shift import centre_shift
from ripewatch.plans import jobs
from ripewatch.sources.schemas import CHANNELS, HISTORY_CENTRES, MODEL_HISTORY


def test_shift_ignores_numbering_and_channel_order(spark):
    def model(run, path, channels=CHANNELS, upper=(9.0,) * 8):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=run // 2)
        return (run, f"m{run}", path, at, at, list(channels), [0.0] * 8, list(upper))

    low, high = [0.0] * 8, [1.0] * 7 + [0.5]
    models = [model(2, "a"), model(3, "a", reversed(CHANNELS)), model(4, "a", upper=(9.0,) * 7 + (8.0,)),
              model(5, "a"), model(9, "b")]
    centres = [(2, 0, low), (2, 1, high), (2, 1, high), (3, 0, high[::-1]), (3, 1, low),
               (4, 0, [3.0, 4.0] + [0.0] * 6), (9, 0, low)]
    found = centre_shift(spark.createDataFrame([*models, models[0]], MODEL_HISTORY),
                         spark.createDataFrame(centres, HISTORY_CENTRES)).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("a", 2, 3, 0, 0.0, False), ("a", 2, 3, 1, 0.0, False), ("a", 3, 4, 0, 5.0, True),
        ("a", 3, 4, 1, None, True), ("a", 4, 5, 0, None, True)]


def test_whole_history(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = jobs.centre_shift(spark, root).collect()
    assert len({(r["run_id"], r["cluster"]) for r in rows}) == len(rows) > 0
