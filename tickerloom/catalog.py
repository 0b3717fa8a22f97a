"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tickerloom.plans import (
    benchmark,
    comparison,
    coverage,
    csv_files,
    downloads,
    estimates,
    features,
    forecasts,
    indicators,
    loaders,
    risk,
    strategy,
    study,
    universe,
)
from tickerloom.streaming import replays

Job = Callable[..., DataFrame]

# Listed in pipeline order. Every public function defined in these modules is a job.
JOB_MODULES = (
    universe,
    downloads,
    loaders,
    csv_files,
    coverage,
    features,
    indicators,
    study,
    benchmark,
    strategy,
    comparison,
    risk,
    estimates,
    forecasts,
    replays,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, in source order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }
