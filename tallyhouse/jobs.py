"""Job discovery. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "profiling",
    "audits",
    "reports",
    "maintenance",
    "streaming",
    "models",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``jobs`` module, keyed by name in definition order."""
    modules = [import_module(f"tallyhouse.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
