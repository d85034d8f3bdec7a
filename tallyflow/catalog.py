"""Query discovery. A query is a public function whose first two parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyflow import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                    queries[name] = function
    return dict(sorted(queries.items()))


def is_stateful(query: Query) -> bool:
    """Return whether the query takes an optional state path as its third parameter."""
    parameters = list(inspect.signature(query).parameters.values())
    return len(parameters) > 2 and parameters[2].annotation == "str | None"
