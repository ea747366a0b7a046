"""Structured Streaming jobs: ingest, refresh, change-feed merge and scoring.

All streams are checkpointed.  Sinks written with ``foreachBatch`` key their
records by the micro-batch id (``sources.records``), so a batch that Spark
replays after a failure replaces its own records instead of adding to them.
No watermark is set anywhere: late readings are never dropped.  Each output
folder belongs to one checkpoint, because batch ids restart with a new one.
"""
