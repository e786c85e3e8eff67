"""Registry of built-in jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from chartloom.plans.auditing import jobs as auditing
from chartloom.plans.combining import jobs as combining
from chartloom.plans.diagnosing import jobs as diagnosing
from chartloom.plans.extracting import jobs as extracting
from chartloom.plans.following import jobs as following
from chartloom.plans.labelling import jobs as labelling
from chartloom.plans.preparing import jobs as preparing
from chartloom.plans.rehearsing import jobs as rehearsing
from chartloom.plans.reporting import jobs as reporting
from chartloom.plans.running import jobs as running
from chartloom.plans.scoring import jobs as scoring
from chartloom.plans.training import jobs as training

TOPICS = (
    running,
    rehearsing,
    preparing,
    extracting,
    scoring,
    reporting,
    labelling,
    auditing,
    diagnosing,
    combining,
    training,
    following,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*TOPICS)
