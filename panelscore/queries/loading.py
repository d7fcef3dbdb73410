"""Data loading helpers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelscore.config import DEFAULT_METHOD, Method
from panelscore.operators.cleaning import Rosters, clean_by_rater, clean_ratings
from panelscore.operators.weighting import Weighting
from panelscore.panel import Panel
from panelscore.plans.materialize import make_unique_path, store
from panelscore.plans.parallel import parallel_map
from panelscore.sources.csv_files import lay_out_files
from panelscore.sources.inputs import ReadOptions, read_season, read_table
from panelscore.sources.schemas import RATINGS
from panelscore.sources.sinks import Output

# Exports write null as an unquoted empty field, so "NA" may be a real name and is not read as null.
EXPORT_READ_OPTIONS = ReadOptions(null_tokens=())


def load_rosters(spark: SparkSession, data_dir: str) -> Rosters:
    return Rosters(
        read_table(spark, data_dir, "raters"), read_table(spark, data_dir, "subjects")
    )


def load_clean(
    spark: SparkSession, data_dir: str, table_name: str = "ratings"
) -> DataFrame:
    """Load the cleaned ratings for a query that reads them once."""
    return clean_ratings(read_table(spark, data_dir, table_name))


def store_clean(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    """Materialize the cleaned ratings' keys, scores and ``also`` columns for repeated reads."""
    return store(
        clean_by_rater(read_table(spark, data_dir, "ratings"), [*RATINGS, *also])
    )


def load_accepted(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load the accepted ratings for a single read. ``extra_cols`` is passed to ``Rosters``."""
    inputs = read_season(spark, data_dir)
    return Rosters(inputs.raters, inputs.subjects, extra_cols).clean_and_accept(
        inputs.ratings
    )


def load_panel(
    spark: SparkSession, data_dir: str, method: Method = DEFAULT_METHOD
) -> Panel:
    """Load the accepted ratings and their rosters for repeated reads."""
    return Panel.of(read_season(spark, data_dir), method)


def load_weighting(spark: SparkSession, data_dir: str) -> Weighting:
    return Weighting.of(load_accepted(spark, data_dir))


def load_prior_weighting(spark: SparkSession, data_dir: str) -> Weighting:
    return Weighting.of(load_clean(spark, data_dir, "prior_ratings"))


def unpack_uploads(spark: SparkSession, data_dir: str) -> str:
    """Restore the uploaded score files from their archived lines and return the directory."""
    uploads_dir = make_unique_path(spark, "uploads")
    lay_out_files(read_table(spark, data_dir, "rating_file_lines"), uploads_dir)
    return uploads_dir


def export_tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[str]:
    """Export the given season tables as compressed CSV and return their paths."""
    output = Output(make_unique_path(spark, "export"))
    parallel_map(
        spark,
        lambda name: output.archive_csv(name, read_table(spark, data_dir, name)),
        table_names,
    )
    return [output.path(name) for name in table_names]
