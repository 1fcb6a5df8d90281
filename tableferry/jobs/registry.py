"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs import (
    audits,
    changes,
    configured,
    first_loads,
    history,
    partitions,
    planning,
    reloads,
    safeguards,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    *(configured, first_loads, reloads, safeguards),
    *(history, changes, partitions, planning, audits),
)
