"""Tables read alike however they are stored: one file or many, integer or double channels."""

import os

import pytest
from pyspark.sql import functions as F

from ripewatch.plans import jobs
from ripewatch.sources.collection import load_collection
from ripewatch.sources.json_export import load_json_export
from ripewatch.sources.schemas import CHANNELS
from ripewatch.sources.tables import read_table

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The tables of sf0.001 as folders of five part files each."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("readings", "reading_changes", "saved_models", "model_centres"):
        read_table(spark, ROOT, name).repartition(5).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", ["ingest_readings_stream", "stream_score_readings", "stream_reading_changes",
                                 "refresh_stream"])
def test_streams_read_folders_like_files(spark, folders, job):
    def rows(root):
        found = getattr(jobs, job)(spark, root).drop("batch_id", "type")
        return sorted(map(repr, found.withColumns(
            {c: F.round(c, 9) for c, kind in found.dtypes if kind == "double"}).collect()))

    assert rows(folders) == rows(ROOT) != []


def test_integer_channels_become_doubles(spark, scratch):
    whole = read_table(spark, ROOT, "readings").where("abs(CO) < 1e6").withColumn("CO", F.round("CO"))
    whole.withColumn("CO", F.col("CO").cast("bigint")).write.parquet(scratch + "/readings.parquet")
    found = read_table(spark, scratch, "readings")
    assert dict(found.dtypes)["CO"] == "double"
    assert found.exceptAll(whole).isEmpty() and found.count() == whole.count()


def test_json_channels(spark, scratch):
    def write(name, value):
        channels = ", ".join(f'"{c}": {value if c == "CO" else 1.5}' for c in CHANNELS)
        with open(f"{scratch}/{name}.json", "w") as file:
            file.write(f'{{"_id": {{"$oid": "a"}}, {channels}}}\n')
        return f"{scratch}/{name}.json"

    for kind in ("$numberInt", "$numberLong", "$numberDouble"):
        assert load_json_export(spark, write(kind[1:], f'{{"{kind}": "2"}}')).first()["CO"] == 2.0
    with pytest.raises(Exception, match="CO|MALFORMED"):
        load_collection(spark, write("text", '"high"'), "json").collect()
