"""Outages, robust bounds and the stability of clusters, on made-up readings against brute force."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from ripewatch.operators.outages import sensor_outages
from ripewatch.operators.robust_bounds import robust_bounds
from ripewatch.operators.stability import adjusted_rand, cluster_stability
from ripewatch.sources.schemas import CHANNELS, READINGS
from tests.fixtures import T0, reading

HOUR = dt.timedelta(hours=1)


def test_outages_equal_a_sorted_walk(spark):
    rng = random.Random(8)
    gap, rows = 24 * HOUR, []
    for i in range(400):
        date = T0 + rng.choice([rng.randint(0, 3000) * HOUR, 700 * HOUR, 724 * HOUR, 748 * HOUR + dt.timedelta(microseconds=1)])
        date = rng.choice([date] * 12 + [None, dt.datetime(2000, 1, 1, 5), dt.datetime(1969, 12, 30, 7)])
        box = rng.choice(["bx-01", "BX-01 ", "bx-02", "bx-03", "", None])
        rows.append(reading(f"d{i}", date, [None] * 8, T0 + 3010 * HOUR, device=box))
    rows.append(reading("quiet", T0, [1.0] * 8, T0, device="bx-04"))
    boxes = defaultdict(list)
    for r in rows:
        box = (r[10] or "").strip().lower()
        if box and r[1] and r[1].date() != dt.date(2000, 1, 1):
            boxes[box].append(r[1])
    want = set()
    for box, dates in boxes.items():
        dates, n = sorted(dates), 0
        for date, after in zip(dates, [*dates[1:], None]):
            n += 1
            if (after or T0 + 3010 * HOUR) - date > gap:
                want.add((box, date, after, n))
                n = 0
    got = sensor_outages(spark.createDataFrame(rows, READINGS)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert sensor_outages(spark.createDataFrame([], READINGS)).count() == 0


def test_robust_bounds_stay_near_the_quantiles(spark):
    rng = random.Random(9)
    rows = [(T0 + dt.timedelta(days=min(9, int(rng.expovariate(0.3))), minutes=rng.randint(0, 1439)),
             *(rng.choice([65535.0, -5.0]) if rng.random() < 0.002 else round(rng.gauss(50, 9), 1) for _ in CHANNELS))
            for _ in range(12_000)] + [(None, *[0.0] * 8)]
    got = robust_bounds(spark.createDataFrame(rows, ["date", *CHANNELS])).collect()
    days = sorted({r[0].date() for r in rows if r[0]})
    assert {(r.day, r.channel) for r in got} == {(d, c) for d in days for c in CHANNELS} and len(got) == 8 * len(days)
    for r in got:
        values = sorted(x[1 + CHANNELS.index(r.channel)] for x in rows if x[0] and x[0].date() <= r.day)
        n = len(values)
        assert r.readings == n
        for bound, rank in ((r.lo, 0.01), (r.hi, 0.99)):
            near = max(1, 0.005 * n)
            first, last = values.index(bound) + 1, n - values[::-1].index(bound)
            assert first - near <= rank * n <= last + near


def test_stability_tells_groups_from_chance(spark):
    rng = random.Random(10)
    groups = [[rng.gauss(c, 0.02) for _ in CHANNELS] for c in (0.2, 0.8) for _ in range(150)]
    even = [[rng.random() for _ in CHANNELS] for _ in range(300)]
    found = []
    for points, centres in ((groups, ((0.2,) * 8, (0.8,) * 8)), (even, ((0.25, *[0.5] * 7), (0.75, *[0.5] * 7)))):
        df = spark.createDataFrame([(f"r{i}", p) for i, p in enumerate(points)], "_id string, features array<double>")
        rows = cluster_stability(df, centres, resamples=3).collect()
        assert [r.resample for r in rows] == [0, 1, 2]
        assert all(r.n00 + r.n01 + r.n10 + r.n11 == 300 and abs(r.drawn - 300) < 5 * 300 ** 0.5 for r in rows)
        assert len({r.n00 + r.n01 for r in rows}) == 1 and len({r.drawn for r in rows}) > 1
        found.append([r.agreement for r in rows])
    assert found[0] == [1.0] * 3 and max(found[1]) < 0.9


@pytest.mark.parametrize("cells, agreement", [
    ({(0, 0): 5, (1, 1): 4}, 1.0), ({(0, 1): 5, (1, 0): 4}, 1.0), ({(0, 0): 9}, 1.0), ({}, 1.0),
    ({(0, 0): 5, (0, 1): 4}, 0.0), ({(0, 0): 2, (0, 1): 1, (1, 1): 3}, 0.324324)])
def test_adjusted_rand(cells, agreement):
    assert adjusted_rand(cells) == pytest.approx(agreement, abs=1e-6)
