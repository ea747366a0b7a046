"""Small readings built by the tests, with answers that can be checked by hand."""

from __future__ import annotations

import datetime as dt

from ripewatch.sources.schemas import CHANNELS, READINGS

T0 = dt.datetime(2024, 1, 1, 0, 0)


def minutes(m: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m)


# Four readings: the first seven channels scale to 0, 0.125, 0.875, 1 and NO2 to
# 1, 0.875, 0.125, 0, so the two canonical clusters are {r1, r2} and {r3, r4}
# with centres [0.0625 x 7, 0.9375] and [0.9375 x 7, 0.0625]; WSSSE is 0.125.
FOUR = [
    ("r1", minutes(10), [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 144.0]),
    ("r2", minutes(30), [11.0, 22.0, 33.0, 44.0, 55.0, 66.0, 77.0, 136.0]),
    ("r3", minutes(0), [17.0, 34.0, 51.0, 68.0, 85.0, 102.0, 119.0, 88.0]),
    ("r4", minutes(20), [18.0, 36.0, 54.0, 72.0, 90.0, 108.0, 126.0, 80.0]),
]
SCALED = {
    "r1": [0.0] * 7 + [1.0],
    "r2": [0.125] * 7 + [0.875],
    "r3": [0.875] * 7 + [0.125],
    "r4": [1.0] * 7 + [0.0],
}
CENTRES = ((0.0625,) * 7 + (0.9375,), (0.9375,) * 7 + (0.0625,))


def reading(_id, date, values, ingested=None, device="bx-0001", firmware="fw-1", note=None):
    return (_id, date, *values, device, ingested or (date or T0) + dt.timedelta(seconds=30),
            firmware, note)


def readings_df(spark, rows=FOUR, extra=()):
    data = [reading(i, d, v) for i, d, v in rows] + list(extra)
    return spark.createDataFrame(data, READINGS)


def channel_dict(values):
    return dict(zip(CHANNELS, values))
