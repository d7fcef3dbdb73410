"""Helpers for comparing results with expected rows and reference SQL queries."""

from __future__ import annotations

import csv
import math
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from panelscore.queries import sql

Rows = DataFrame | pa.Table


def stated(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against a season's data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(sql.load_statement(name)))


def to_arrow(rows: Rows) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def to_records(rows: Rows) -> list[dict]:
    return to_arrow(rows).to_pylist()


def to_sorted_tuples(rows: Rows, *columns: str) -> list[tuple]:
    table = to_arrow(rows).select(columns) if columns else to_arrow(rows)
    return _sort_rows(tuple(record.values()) for record in table.to_pylist())


def grouped(rows: Rows, *key_cols: str) -> dict:
    """Group records by key. Keys are scalars for a single column and tuples for several."""
    groups = defaultdict(list)
    for record in to_records(rows):
        values = tuple(record[name] for name in key_cols)
        groups[values if len(key_cols) > 1 else values[0]].append(record)
    return dict(groups)


def read_csv_records(directory: Path) -> list[dict]:
    """Read a directory's CSV part files in order, as a non-Spark consumer would."""
    records = []
    for part in sorted(directory.glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def assert_rows(actual: Rows, expected: Iterable[Iterable]) -> None:
    actual_rows = to_sorted_tuples(actual)
    expected_rows = _sort_rows(map(tuple, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_same_table(actual: Rows, expected: Rows) -> None:
    actual_table = to_arrow(actual)
    expected_table = to_arrow(expected)
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} is not {_get_column_types(expected_table)}"
    assert_rows(actual_table, to_sorted_tuples(expected_table))


def assert_includes(actual: Rows, expected: pa.Table) -> None:
    """Assert that the expected columns match, ignoring any extra columns."""
    assert_same_table(to_arrow(actual).select(expected.column_names), expected)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _is_close(one: object, other: object) -> bool:
    """Compare values, allowing floats to differ by 1e-9 as results are rounded to nine decimals."""
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1.1e-9)
    return one == other


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
