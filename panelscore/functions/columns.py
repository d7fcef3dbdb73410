"""Helpers for referencing and aliasing columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Return a column by name, quoted because user headers may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(exprs: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in exprs.items()]


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(
        operator.and_, (named(name).isNotNull() for name in names), F.lit(True)
    )


def entity_columns(kind: str) -> list[Column]:
    """Return ``kind`` and ``entity_id`` columns so raters and subjects can share one table."""
    return [
        F.lit(kind).alias("kind"),
        F.col(f"{kind}_id").cast("string").alias("entity_id"),
    ]
