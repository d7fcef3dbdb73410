"""Readers for a scoring run's ratings, raters and subjects, from Parquet tables or CSV files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelscore.errors import InputError
from panelscore.functions.clock import utc_ntz_to_timestamp
from panelscore.functions.columns import named
from panelscore.functions.text import NULL_TOKENS
from panelscore.plans.materialize import store_with_metrics
from panelscore.plans.parallel import parallel_map, run_in_parallel
from panelscore.sources import filesystem, schemas
from panelscore.sources.csv_files import UPLOADS, CsvFiles, Dialect, list_files
from panelscore.sources.score_files import read_score_files
from panelscore.sources.sinks import CSV_DIALECT
from panelscore.sources.value_types import loosely_typed, misfits, with_declared_types

INPUT_TABLES = ("ratings", "raters", "subjects")

_PARQUET_MAGIC = b"PAR1"


@dataclass(frozen=True)
class Inputs:
    """Raw ratings and rosters. Each has a sortable ``seq`` column, where higher means more recent.

    Attributes:
        unparsed: for CSV input, the records that could not be parsed into ratings.
        mistyped: for a loosely typed table, the rows with a value such as 4.5 or "four". The raw
            values are listed in ``mistyped_values``. These rows are excluded from ``ratings``.
    """

    ratings: DataFrame
    raters: DataFrame
    subjects: DataFrame
    unparsed: DataFrame | None = None
    mistyped: DataFrame | None = None


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading the inputs.

    Attributes:
        headers: a mapping from canonical to source column names, such as ``{"rater_id": "email"}``.
            The main job applies the same mapping to its CSV output.
        null_tokens: the strings read as null in CSV unless quoted, besides an unquoted empty field.
        raw_uploads: treat the score files as unprocessed uploads. Each line holds one rating, the
            default null tokens apply even if quoted, a ``seq`` column does not override row order,
            and a file with an invalid header is quarantined instead of failing the run.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    null_tokens: Sequence[str] = NULL_TOKENS
    raw_uploads: bool = False


DEFAULT_READ_OPTIONS = ReadOptions()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a season's directory, treating timestamps without a time zone as UTC."""
    df = spark.read.parquet(filesystem.escape_glob(table_path(data_dir, name)))
    ntz_columns = [column for column, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns(
        {column: utc_ntz_to_timestamp(named(column)) for column in ntz_columns}
    )


def read_season(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the ratings and rosters from a season's directory, without validation."""
    return Inputs(
        *parallel_map(spark, partial(read_table, spark, data_dir), INPUT_TABLES)
    )


def read_inputs(
    spark: SparkSession,
    ratings_path: str,
    raters_path: str,
    subjects_path: str,
    options: ReadOptions = DEFAULT_READ_OPTIONS,
) -> Inputs:
    """Read three files or directories, each Parquet or CSV, and resolve their columns by name.

    If an input has no ``seq`` column, one is derived from file order and row position.

    Raises:
        InputError: if a path cannot be read or a required column is missing.
    """
    (ratings, *rejected_dfs), raters, subjects = run_in_parallel(
        spark,
        lambda: _read_ratings(spark, ratings_path, options),
        lambda: read_with_schema(spark, raters_path, schemas.RATERS, options),
        lambda: read_with_schema(spark, subjects_path, schemas.SUBJECTS, options),
    )
    return Inputs(ratings, raters, subjects, *rejected_dfs)


def read_with_schema(
    spark: SparkSession,
    path: str,
    schema: schemas.Columns,
    options: ReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Read one table, such as a roster, as ``read_inputs`` does. Extra CSV columns stay strings."""
    with _guard_read(spark, path) as is_parquet:
        if is_parquet:
            df = _read_parquet(spark, path, schema, options)
        else:
            df = _read_csv_table(spark, path, schema, options)
    return with_declared_types(df, schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, mode: str = "FAILFAST"
) -> DataFrame:
    """Read CSV files that share one header and may contain multiline fields.

    This is the inverse of ``Output.write_csv``: an unquoted empty field is null, and a quoted one is
    an empty string.
    """
    # Spark also reads any field equal to ``nullValue`` as null, so use a value no file contains.
    reader = spark.read.options(**CSV_DIALECT, nullValue=uuid.uuid4().hex, mode=mode)
    return reader.csv(
        filesystem.escape_glob(path), schema, enforceSchema=False, multiLine=True
    )


def _read_csv_table(
    spark: SparkSession, path: str, schema: schemas.Columns, options: ReadOptions
) -> DataFrame:
    """Read a CSV table. Missing trailing fields are null; extra ones imply shifted values and raise."""
    csv = CsvFiles.read(spark, path, Dialect(null_tokens=options.null_tokens))
    files_df = list_files(spark, path).join(csv.headers, "file_name", "left")
    distinct_headers = (
        files_df.groupBy("names").agg(F.min("file_name").alias("file_name")).collect()
    )
    column_mapping: dict[str, str] = {}
    for source_names, file_name in sorted(
        distinct_headers, key=lambda row: row.file_name
    ):
        resolved_names = _resolve_column_names(
            source_names or [], schema, options, f"{file_name} in {path}"
        )
        column_mapping |= {
            source_name: name
            for source_name, name in zip(source_names, resolved_names, strict=True)
            if source_name
        }

    column_indexes = [
        (F.array_position("names", source_name) - 1).cast("int")
        for source_name in column_mapping
    ]
    file_metadata_df = csv.headers.select(
        "file_name",
        F.array(*column_indexes).alias("at"),
        F.size("names").alias("width"),
    )
    fields = F.col("fields")
    is_malformed = fields.isNull() | (F.size(fields) > F.col("width"))
    parsed_df, metrics = store_with_metrics(
        csv.with_fields(file_metadata_df)
        .filter(F.col("row_no") > 0)
        .select(
            F.when(is_malformed, F.col("line_text")).alias("faulty"),
            F.struct("file_name", "row_no").alias("place"),
            *(
                F.get(fields, F.col("at")[i]).alias(str(i))
                for i in range(len(column_mapping))
            ),
        ),
        faulty=F.count("faulty"),
    )
    if metrics["faulty"]:
        malformed_line = parsed_df.agg(F.min("faulty")).first()[0]
        raise InputError(
            f"{path} has broken quotes or more fields than its header in {malformed_line!r}"
        )
    if "seq" not in column_mapping:
        return parsed_df.drop("faulty").toDF("seq", *column_mapping.values())
    untyped_df = parsed_df.drop("faulty", "place").toDF(*column_mapping.values())
    return with_declared_types(untyped_df, {"seq": "bigint"})


@contextmanager
def _guard_read(
    spark: SparkSession, path: str, may_be_empty: bool = False
) -> Iterator[bool]:
    """Yield whether a path holds Parquet, and wrap any failure to read it in an ``InputError``."""
    if not filesystem.exists(spark, path):
        raise InputError(f"cannot read {path}: no such file or folder")
    try:
        first_bytes = filesystem.read_first_bytes(spark, path, len(_PARQUET_MAGIC))
        if not first_bytes and not may_be_empty:
            raise InputError(f"cannot read {path}: it is empty")
        yield first_bytes == _PARQUET_MAGIC
    except (PySparkException, Py4JJavaError) as exc:
        cause = str(getattr(exc, "java_exception", exc)).splitlines()[0]
        raise InputError(f"cannot read {path}: {cause}") from exc


def _read_ratings(
    spark: SparkSession, path: str, options: ReadOptions
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Return ``(ratings, unparsed, mistyped)``, as described in ``Inputs``."""
    with _guard_read(spark, path, may_be_empty=options.raw_uploads) as is_parquet:
        if is_parquet:
            ratings, mistyped = _split_mistyped(
                _read_parquet(spark, path, schemas.RATINGS, options)
            )
            return ratings, None, mistyped
        dialect = (
            UPLOADS if options.raw_uploads else Dialect(null_tokens=options.null_tokens)
        )
        uploads = read_score_files(spark, path, options.headers, dialect).stored()
    if not options.raw_uploads and (
        invalid_file := uploads.files.filter(~F.col("header_ok")).first()
    ):
        raise InputError(
            f"{invalid_file.file_name} in {path} must name {', '.join(schemas.RATINGS)} once each, "
            f"but its header is {invalid_file.header!r}"
        )
    return (
        uploads.ratings(by_own_seq=not options.raw_uploads),
        uploads.quarantine(),
        None,
    )


def _split_mistyped(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    if not loosely_typed(df, schemas.RATINGS):
        return with_declared_types(df, schemas.RATINGS), None
    checked_df = df.withColumn("mistyped_values", misfits(df, schemas.RATINGS))
    typed_df = with_declared_types(checked_df, schemas.RATINGS)
    is_valid = F.size("mistyped_values") == 0
    return typed_df.filter(is_valid).drop("mistyped_values"), typed_df.filter(~is_valid)


def _read_parquet(
    spark: SparkSession, path: str, schema: schemas.Columns, options: ReadOptions
) -> DataFrame:
    df = spark.read.parquet(filesystem.escape_glob(path))
    if "seq" not in df.columns:
        df = df.select(
            F.struct("_metadata.file_path", "_metadata.row_index").alias("seq"), "*"
        )
    return df.toDF(*_resolve_column_names(df.columns, schema, options, path))


def _resolve_column_names(
    source_names: Sequence[str],
    schema: schemas.Columns,
    options: ReadOptions,
    source: str,
) -> list[str]:
    source_to_canonical = {
        source_name: name
        for name, source_name in options.headers.items()
        if name in schema
    }
    resolved_names = [source_to_canonical.get(name, name) for name in source_names]
    if missing := [name for name in schema if name not in resolved_names]:
        raise InputError(f"{source} has no column {', '.join(missing)}")
    if duplicates := [name for name in schema if resolved_names.count(name) > 1]:
        raise InputError(f"{source} has more than one column {', '.join(duplicates)}")
    return resolved_names
