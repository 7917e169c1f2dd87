"""Discovery of jobs, reports and models by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from sensorloom import jobs, models, reports

Runnable = Callable[..., DataFrame]


def discover_runnables() -> dict[str, Runnable]:
    """Return the ``__all__`` exports of every module in ``jobs``, ``reports`` and ``models``."""
    runnables = {}
    for package in (jobs, reports, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            runnables |= {
                name: getattr(module, name) for name in getattr(module, "__all__", ())
            }
    return runnables


def get_summary(runnable: Runnable) -> str:
    return inspect.getdoc(runnable).splitlines()[0]


def takes(runnable: Runnable, parameter: str) -> bool:
    return parameter in inspect.signature(runnable).parameters
