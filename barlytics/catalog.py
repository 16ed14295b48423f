"""Registry of the jobs in :mod:`barlytics.plans`, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from barlytics.plans import (
    audits,
    fields,
    ingest,
    learning,
    live,
    loads,
    market,
    prices,
    replays,
    results,
    volume,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    results,
    loads,
    live,
    replays,
    volume,
    prices,
    market,
    audits,
    learning,
    fields,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a job module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }


def get_doc_summary(obj: Job | ModuleType) -> str:
    return inspect.getdoc(obj).splitlines()[0]
