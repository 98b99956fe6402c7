"""Registry of all jobs by name. A job takes a Spark session and a data directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from spokelake import plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs() -> Iterator[Job]:
    """Yield the public functions under ``plans`` and ``streaming`` whose first parameters are ``spark, data_dir``."""
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    yield function


JOBS: dict[str, Job] = {job.__name__: job for job in _discover_jobs()}
