"""Registry of the built-in jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans.ingestion import drops, loads, stored_tables
from tallyhouse.plans.learning import classifiers, clusters
from tallyhouse.plans.monitoring import daily, dashboards, storage
from tallyhouse.plans.statistics import description, inference, preparation, shopping
from tallyhouse.plans.streams import catch_up

MODULES = (
    loads,
    drops,
    stored_tables,
    daily,
    storage,
    dashboards,
    catch_up,
    preparation,
    description,
    inference,
    shopping,
    classifiers,
    clusters,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
