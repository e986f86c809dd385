"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that write data use a new lake under ``spark.checkpoint.dir``, so every run starts from a
clean state. To persist a lake across runs, call the jobs in ``vintagelake.plans`` and
``vintagelake.streaming`` with your own ``Lake``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vintagelake.queries import (
    analytics,
    archives,
    checks,
    curation,
    history,
    ingestion,
    manifests,
    predictions,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_FAMILIES = (
    ingestion,
    manifests,
    archives,
    curation,
    history,
    analytics,
    checks,
    streams,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: member
        for module in _FAMILIES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
