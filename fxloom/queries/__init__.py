"""Predefined jobs over a directory of input tables. Each is a function of ``(spark, data_dir)``.

Jobs that write create a new lake in the session's shared directory and return the data read back from it.
Where a job's result can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant is the DuckDB reference
query that the tests compare it against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all predefined jobs and return them keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_signature
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs
