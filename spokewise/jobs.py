"""The jobs a data team runs by name: every function of (spark, data_dir) in the plan modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans import (
    approx,
    campus,
    fares,
    fleet,
    forecasting,
    graphs,
    history,
    ingest,
    pipeline,
    publishing,
    quality,
    repairs,
    riders,
    stations,
    supply,
    totals,
    wallets,
)

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (
    approx, campus, fares, fleet, forecasting, graphs, history, ingest, pipeline, publishing, quality, repairs, riders,
    stations, supply, totals, wallets,
)


def _jobs_of(module: object) -> dict[str, Job]:
    own = {name: f for name, f in inspect.getmembers(module, inspect.isfunction) if f.__module__ == module.__name__}
    return {name: f for name, f in own.items() if list(inspect.signature(f).parameters) == ["spark", "data_dir"]}


JOBS: dict[str, Job] = {name: job for module in MODULES for name, job in _jobs_of(module).items()}
