"""Registry of queries that can be run by name. Each takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from revisory.plans import weekly
from revisory.plans.landing import acquire, audits, downloads, manifests
from revisory.plans.load import (
    breakdowns,
    conform,
    control,
    gates,
    ingest,
    lineage,
    processing,
)
from revisory.plans.marts import exports, outlook, panel, refresh, reports
from revisory.plans.monitoring import consistency, health, profiles
from revisory.plans.studies import areas, forecasts, regressions, revisions, trends
from revisory.streaming import replay

_MODULES = (
    *(downloads, manifests, acquire, audits),
    *(ingest, control, conform, gates, processing, breakdowns, lineage),
    *(panel, outlook, reports, exports, refresh, weekly),
    *(health, consistency, profiles),
    *(revisions, areas, trends, regressions, forecasts),
    replay,
)

# Register every public function taking (spark, data_dir), except the read_* input loaders.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith(("_", "read_"))
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
