"""The physical plans keep the properties the design relies on at scale."""

import contextlib
import io
import os
import re

from ripewatch.functions.validity import all_valid
from ripewatch.operators import pick
from ripewatch.operators.changes import current_documents
from ripewatch.operators.snapshot import clean_readings, snapshot_readings, validate_readings
from ripewatch.sources.schemas import CHANNELS
from ripewatch.sources.tables import read_table

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def exchanges(text: str) -> list[str]:
    return re.findall(r"Exchange (\w+)", text)


def test_snapshot_is_one_shuffle_on_id(spark):
    text = plan(snapshot_readings(read_table(spark, ROOT, "readings")))
    assert exchanges(text) == ["hashpartitioning"] and "hashpartitioning(_id" in text
    assert "Join" not in text and "Window" not in text


def test_change_merge_in_the_cycle_is_one_shuffle(spark):
    text = plan(current_documents(read_table(spark, ROOT, "readings"),
                                  read_table(spark, ROOT, "reading_changes")))
    assert exchanges(text) == ["hashpartitioning"] and "Join" not in text


def test_earliest_reading_is_one_global_aggregation_after_the_snapshot(spark):
    text = plan(pick.pick_scaled(clean_readings(snapshot_readings(read_table(spark, ROOT, "readings"))),
                                 CHANNELS))
    assert sorted(exchanges(text)) == ["SinglePartition", "hashpartitioning"]
    # The only sorts are the snapshot aggregation's sorts on _id; nothing sorts by date.
    assert set(re.findall(r"Sort \[(\w+)#", text)) == {"_id"}


def test_scans_read_only_needed_columns_and_push_filters(spark):
    clean = read_table(spark, ROOT, "readings").where(all_valid())
    text = plan(clean.select(*CHANNELS).groupBy().count())
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert {f.split(":")[0] for f in schema.split(",")} == set(CHANNELS)
    assert "PushedFilters: [IsNotNull(C2H5OH)" in text
