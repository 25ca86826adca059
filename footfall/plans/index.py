"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.plans import (
    audience,
    delivery,
    health,
    ingest,
    live,
    models,
    revenue,
    rollup,
    sessions,
    tables,
    traffic,
)

_MODULES = (
    ingest,
    delivery,
    tables,
    rollup,
    live,
    traffic,
    revenue,
    sessions,
    audience,
    health,
    models,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans by name: the functions in `_MODULES` whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(plan: Callable[..., DataFrame]) -> str | None:
    """Return the plan's DuckDB reference query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
