"""Discovery of the jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from shardmill import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in `plans` and `streaming` whose first parameters are `spark` and `data_dir`, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if function.__module__ == module.name and parameters[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs
