"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelscore.queries import (
    estimates,
    intake,
    models,
    quality,
    raters,
    standings,
    steps,
    streams,
    subjects,
)

QUERY_MODULES = (
    standings,
    intake,
    quality,
    raters,
    subjects,
    models,
    estimates,
    streams,
    steps,
)

# Every public function defined in a query module is registered as a query.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def get_description(name: str) -> str:
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def writes_output(name: str) -> bool:
    return "output_dir" in inspect.signature(QUERIES[name]).parameters
