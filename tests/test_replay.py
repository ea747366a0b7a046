"""The replay of past statuses against taking a snapshot anew for each run, on made-up readings."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ripewatch.operators.replay import replay_statuses
from ripewatch.operators.snapshot import clean_readings, snapshot_readings
from ripewatch.sources.schemas import CHANNELS, READINGS
from tests.fixtures import T0, reading

HISTORY = ("run_id long, uid string, filePath string, snapshot_at timestamp, saved_at timestamp, "
           "channels array<string>, lower array<double>, upper array<double>")


def test_replay_equals_a_snapshot_per_run(spark):
    rng = random.Random(17)
    hour = dt.timedelta(hours=1)
    rows = []
    for i in range(120):
        for _ in range(rng.choice((1, 1, 2, 4))):
            date = rng.choice([None, T0 + rng.randint(0, 40) * hour, T0 + rng.randint(0, 40) * hour])
            values = [rng.choice([float(rng.randint(0, 9))] * 9 + [None]) for _ in CHANNELS]
            rows.append(reading(f"d{i:03}", date, values, T0 + rng.randint(1, 60) * hour))
    rows += rows[:9]
    df = spark.createDataFrame(rows, READINGS)
    names = [*CHANNELS[3:], *CHANNELS[:3]]
    runs = [(n, "u", "p", T0 + (3 * n) * hour, T0, names, [0.0] * 8, [9.0] * 7 + [9.0 if n % 5 else 0.0]) for n in range(24)]
    centres = [(n, c, [rng.random() for _ in CHANNELS]) for n in range(24) if n % 7 for c in range(n % 4 + 1)]
    got = {r.run_id: tuple(r)[1:] for r in replay_statuses(
        df, spark.createDataFrame(runs, HISTORY),
        spark.createDataFrame(centres, "run_id long, centre_index int, centre array<double>")).collect()}
    assert len(got) == len(runs)
    for n, *_, upper in runs:
        seen = clean_readings(snapshot_readings(df.where(F.col("ingested_at") <= runs[n][3]))).collect()
        first = min(seen, key=lambda r: (r.date is not None, r.date or T0, r["_id"]), default=None)
        cluster = None
        own = sorted([c[names.index(x)] for x in CHANNELS] for run, _, c in centres if run == n)
        if first and own and 0.0 not in upper:
            far = [sum((first[x] / 9 - v) ** 2 for x, v in zip(CHANNELS, c)) for c in own]
            cluster = far.index(min(far))
        assert got[n] == (len(seen), first and first["_id"], first and first["date"], cluster)
