"""Job discovery: every function named ``run_<name>`` in `JOB_PACKAGES` is a job."""

import importlib
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "ingest",
    "plans",
    "reports",
    "analysis",
    "network",
    "models",
    "streaming",
)
_JOB_PREFIX = "run_"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes a session, a data directory and keyword options, and returns a DataFrame."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"matchmill.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(get_module_jobs(importlib.import_module(module_info.name)))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's jobs, keyed by name without the ``run_`` prefix."""
    return {
        name.removeprefix(_JOB_PREFIX): job
        for name, job in vars(module).items()
        if name.startswith(_JOB_PREFIX)
    }
