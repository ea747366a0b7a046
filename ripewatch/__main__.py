"""Command line: run a refresh cycle, or the streaming refresh, over a readings source.

    python -m ripewatch cycle   --source PATH --out DIR --model PATH --run-id N [--changes PATH]
    python -m ripewatch refresh --source DIR --out DIR [--model PATH] [--interval "10 minutes"] [--once]

``--source`` is a Parquet table of readings.  ``--format`` picks another Spark source, such as a
document-database connector with ``--option key=value``, or ``extended-json`` for an export of the
database.  ``--collection`` names the collection: a folder in the source, or the connector's.
The session comes from ``spark-submit`` or the environment, so the master,
shuffle partitions and ``spark.checkpoint.dir`` are the cluster's.
"""

from __future__ import annotations

import argparse
import posixpath
import sys

from pyspark.sql import DataFrame, SparkSession

from ripewatch.plans.cycle import run_cycle
from ripewatch.sources.json_export import read_exported_readings
from ripewatch.sources.schemas import READING_CHANGES
from ripewatch.sources.tables import read_readings
from ripewatch.streaming.refresh import RefreshLayout, latest_status, start_refresh
from ripewatch.streaming.sources import readings_stream


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for p in pairs:
        key, _, value = p.partition("=")
        out[key] = value
    return out


FILE_FORMATS = ("extended-json", "parquet", "json", "orc")


def _readings(spark: SparkSession, fmt: str, source: str, collection: str | None, options: dict[str, str]) -> DataFrame:
    """The readings of a named collection in any format."""
    if collection and fmt in FILE_FORMATS:
        source = posixpath.join(source, collection)
    elif collection:
        options = {"collection": collection, **options}
    if fmt == "extended-json":
        return read_exported_readings(spark, source, **options)
    return read_readings(spark, source, fmt, **options)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ripewatch")
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("cycle", help="one refresh cycle")
    c.add_argument("--source", required=True)
    c.add_argument("--format", default="parquet")
    c.add_argument("--collection")
    c.add_argument("--option", action="append", default=[])
    c.add_argument("--changes")
    c.add_argument("--out", required=True)
    c.add_argument("--model", required=True)
    c.add_argument("--run-id", type=int, required=True)
    c.add_argument("--on-invalid", choices=["skip", "error"], default="skip")
    r = sub.add_parser("refresh", help="streaming refresh")
    r.add_argument("--source", required=True, help="folder that receives reading files")
    r.add_argument("--out", required=True)
    r.add_argument("--model", help="where to save the models; by default in the output folder")
    r.add_argument("--interval", default="10 minutes")
    r.add_argument("--once", action="store_true", help="process what is there, then stop")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ripewatch-{args.command}").getOrCreate()
    if args.command == "cycle":
        readings = _readings(spark, args.format, args.source, args.collection, _options(args.option))
        changes = read_readings(spark, args.changes, schema=READING_CHANGES) if args.changes else None
        run_cycle(readings, args.out, args.model, args.run_id, changes=changes,
                  on_invalid=args.on_invalid).show(truncate=False)
    else:
        layout = RefreshLayout(args.out, args.model)
        query = start_refresh(readings_stream(spark, args.source), layout,
                              available_now=args.once, processing_time=args.interval)
        query.awaitTermination()
        latest_status(spark, layout).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
