"""Parquet and CSV sinks for job results."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from panelscore.functions.columns import named
from panelscore.plans.materialize import checkpoint, make_unique_path
from panelscore.sources import filesystem

# RFC 4180, with whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_ROWS_PER_ARCHIVE = 250_000


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a model's terms, without needing a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    parsed_records = F.from_json(F.lit(records_json), ArrayType(struct_type))
    return spark.range(1, numPartitions=1).select(F.inline(parsed_records))


@dataclass(frozen=True)
class Output:
    """A directory with one named subdirectory per result. Writing a result overwrites only that one.

    ``headers`` maps column names to the header names used in CSV files.
    """

    folder: str
    headers: Mapping[str, str] | None = None

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Output:
        """Create an output at ``folder``, defaulting to a new path in the cluster's shared directory."""
        return cls(folder or make_unique_path(spark, "output"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read_table(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ) -> DataFrame:
        return spark.read.load(
            filesystem.escape_glob(self.path(name)), "parquet", schema
        )

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read_table(df.sparkSession, name, df.schema)

    def write_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df``, and return the whole table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_column).parquet(self.path(name))
        return self.read_table(df.sparkSession, name, df.schema).select(*df.columns)

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[str] = (),
        quote_all: bool = False,
    ) -> None:
        """Write CSV part files with headers. Read in file name order, they are sorted by ``order_by``.

        Nested columns are serialized as JSON. Sorting samples its input before reading it, so pass a
        DataFrame that is cheap to compute twice. ``quote_all`` is meant for data without nulls, and
        prevents readers from parsing a string such as "NA" as null.
        """
        writer = self._csv_writer(df.orderBy(*order_by) if order_by else df)
        writer.csv(self.path(name), quoteAll=quote_all)

    def archive_csv(self, name: str, df: DataFrame) -> None:
        """Write gzipped CSV part files. Gzip is not splittable, so rows per file are capped."""
        writer = self._csv_writer(df).option("maxRecordsPerFile", _ROWS_PER_ARCHIVE)
        writer.csv(self.path(name), compression="gzip")

    def publish_csv(
        self, name: str, df: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Checkpoint ``df`` so it is computed once, write it as CSV, and return it with its types."""
        df = checkpoint(df)
        self.write_csv(name, df, order_by)
        return df

    def _csv_writer(self, df: DataFrame) -> DataFrameWriter:
        nested_types = (ArrayType, MapType, StructType)
        json_columns = {
            field.name: F.to_json(named(field.name))
            for field in df.schema
            if isinstance(field.dataType, nested_types)
        }
        renamed_df = df.withColumns(json_columns).withColumnsRenamed(
            dict(self.headers or {})
        )
        return renamed_df.write.mode("overwrite").options(**CSV_DIALECT)
