"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridload.queries import (
    audits,
    billing,
    cleansing,
    cycles,
    exports,
    history,
    incremental,
    loads,
    maintenance,
    profiles,
    repairs,
    streams,
    validation,
)

MODULES = (
    exports,
    billing,
    validation,
    cleansing,
    loads,
    cycles,
    maintenance,
    incremental,
    streams,
    history,
    audits,
    repairs,
    profiles,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
