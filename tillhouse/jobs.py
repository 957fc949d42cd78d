"""Discovery of built-in jobs by name.

A job is a public function of ``(spark, source_dir)`` that returns a DataFrame. It reads the source
tables from ``source_dir``, and writes any output tables to a new warehouse under the cluster's
shared folder.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "quality", "reports", "mining", "learning", "streaming")


def all_jobs() -> dict[str, Job]:
    jobs = {}
    for name in _PACKAGES:
        package = importlib.import_module(f"tillhouse.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_job)
            )
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "source_dir"]
    )
