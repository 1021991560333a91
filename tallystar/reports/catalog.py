"""Report discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallystar import reports
from tallystar.sources.tables import Source

Report = Callable[[SparkSession, Source], DataFrame]


def discover_reports() -> dict[str, Report]:
    """Return this package's functions whose first arguments are ``spark`` and ``source``."""
    module_names = (module.name for module in pkgutil.iter_modules(reports.__path__))
    return {
        name: function
        for module in (
            import_module(f"{reports.__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
