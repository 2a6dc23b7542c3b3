"""Find the query jobs by name: every public ``(spark, root)`` function in the plan modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordercraft.plans import customers, monitoring, pages, profiling, rates, reports, runs, streams

MODULES = [reports, profiling, rates, monitoring, pages, runs, customers, streams]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Query name -> job, for every function of the plan modules taking (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))
