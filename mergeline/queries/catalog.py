"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mergeline.queries import (
    accounts,
    equipment,
    estimates,
    extracts,
    identity,
    merges,
    quality,
    reconciliation,
    run_log,
    steps,
    stored,
    streams,
    syncs,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    syncs,
    extracts,
    steps,
    merges,
    stored,
    streams,
    reconciliation,
    quality,
    equipment,
    accounts,
    identity,
    run_log,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
