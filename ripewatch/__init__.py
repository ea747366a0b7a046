"""ripewatch: Spark jobs for monitoring food freshness from gas-sensor readings.

Readings from eight gas channels are snapshotted, validated, min-max scaled and
clustered with MLlib k-means; the fitted model is saved with its scaling
bounds, registered in a models table, and the status of one chosen reading is
published to a status table.  The same cycle also runs as a Structured
Streaming refresh.  Archived models and the registration / status logs left
behind by earlier cycles can be audited and replayed against current data.

Subpackages:

* ``sources``    -- declared schemas, table and export readers, versioned record tables
* ``functions``  -- column expressions (validity, scaling, distances, ordering keys)
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``plans``      -- whole jobs: the refresh cycle, model store, named table jobs
* ``streaming``  -- Structured Streaming versions of ingest, refresh, change merge, scoring
"""

from ripewatch.operators.bounds import CannotFit, collect_bounds
from ripewatch.operators.kmeans import cost, fit_kmeans, predict
from ripewatch.operators.pick import pick_reading
from ripewatch.operators.snapshot import clean_readings, snapshot_readings, validate_readings
from ripewatch.plans.cycle import run_cycle
from ripewatch.plans.model_store import load_model, load_registered, save_model
from ripewatch.sources.collection import load_collection, load_live_collection
from ripewatch.sources.schemas import CHANNELS
from ripewatch.streaming.refresh import RefreshLayout, start_refresh

__all__ = [
    "CHANNELS", "CannotFit", "RefreshLayout", "clean_readings", "collect_bounds", "cost",
    "fit_kmeans", "load_collection", "load_live_collection", "load_model",
    "load_registered", "pick_reading", "predict", "run_cycle", "save_model", "snapshot_readings", "start_refresh",
    "validate_readings",
]
