"""Queries that ingest ratings from the log, uploaded files and forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelscore.jobs import intake, loads
from panelscore.operators import behaviour, cleaning
from panelscore.operators.forms import form_ratings
from panelscore.queries.loading import load_clean, unpack_uploads
from panelscore.sources import schemas
from panelscore.sources.inputs import read_season, read_table
from panelscore.sources.pinning import check_input_fingerprint
from panelscore.sources.score_files import read_score_files
from panelscore.sources.sinks import Output


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete rating per rater and subject, validated against the schema."""
    return cleaning.require_schema(load_clean(spark, data_dir), schemas.RATINGS)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete and duplicate ratings removed by cleaning."""
    ratings = read_table(spark, data_dir, "ratings")
    return cleaning.cleaning_audit(ratings, cleaning.clean_ratings(ratings))


def accepted_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ratings accepted for scoring and quarantine all other rows with a reason."""
    return intake.accept_ratings(
        read_season(spark, data_dir), Output.at(spark, output_dir)
    )


def csv_ratings_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded score files into typed rows in source order, quarantining invalid lines."""
    uploads_dir = unpack_uploads(spark, data_dir)
    return intake.ingest_score_files(spark, uploads_dir, Output.at(spark, output_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded score file's validation status so its sender knows what to fix."""
    return read_score_files(spark, unpack_uploads(spark, data_dir)).audit()


def forms_to_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the manually entered daily forms into ratings and write them as score files."""
    forms = read_table(spark, data_dir, "rating_forms")
    return intake.convert_forms(forms, Output.at(spark, output_dir))


def merge_form_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert form ratings and return the stored ratings with the merge action for each pair.

    A later run on the same directory merges additional forms, and fails if the log has changed.
    """
    table = loads.get_merged_ratings_table(spark, Output.at(spark, output_dir))
    check_input_fingerprint(read_table(spark, data_dir, "ratings"), table.path)
    table.replace(0, load_clean(spark, data_dir))
    return loads.upsert_latest_ratings(
        table, form_ratings(read_table(spark, data_dir, "rating_forms"))
    )


def daily_ratings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ratings in daily batches, resuming any interrupted run, and return the load log."""
    daily_load = loads.DailyLoad(spark, Output.at(spark, output_dir))
    return daily_load.run(read_table(spark, data_dir, "ratings"))


def rating_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every rating version and when it was superseded, including those cleaning drops."""
    history = behaviour.revision_history(read_table(spark, data_dir, "ratings"))
    return Output.at(spark, output_dir).write_table("revision_history", history)


def late_rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each day's ratings arrive, to decide when a day can be finalized."""
    return behaviour.audit_late_arrivals(read_table(spark, data_dir, "ratings"))
