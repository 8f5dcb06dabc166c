"""Discovery of built-in jobs: public functions whose first parameters are ``spark, data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallywatch import plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs keyed by name, in alphabetical order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                param_names = list(inspect.signature(function).parameters)
                if param_names[:2] == ["spark", "data_dir"] and not name.startswith(
                    "_"
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))
