"""Ingestion jobs that convert raw inputs to ratings and quarantine rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelscore.operators.cleaning import Rosters, ScreenedRatings
from panelscore.operators.forms import form_quarantine, form_ratings
from panelscore.plans.materialize import checkpoint
from panelscore.plans.parallel import run_in_parallel
from panelscore.sources.csv_files import FORM_EXPORTS
from panelscore.sources.inputs import Inputs
from panelscore.sources.schemas import RATINGS
from panelscore.sources.score_files import read_score_files
from panelscore.sources.sinks import Output


def accept_ratings(inputs: Inputs, output: Output) -> DataFrame:
    """Write valid ratings to ``accepted_ratings`` and all others to ``quarantine``."""
    rosters = Rosters(inputs.raters, inputs.subjects)
    screened = ScreenedRatings.of(
        inputs.ratings, rosters, inputs.mistyped, keep=["seq", *RATINGS]
    )
    accepted_df = screened.accepted().select("seq", *RATINGS, "cohort")
    result_df, _ = run_in_parallel(
        accepted_df.sparkSession,
        lambda: output.write_table("accepted_ratings", accepted_df),
        lambda: output.write_table("quarantine", screened.quarantine()),
    )
    return result_df


def ingest_score_files(
    spark: SparkSession, input_dir: str, output: Output
) -> DataFrame:
    """Parse score files into ``typed_ratings`` and write rejected lines to ``unparsed_lines``."""
    uploads = read_score_files(spark, input_dir)
    result_df, _ = run_in_parallel(
        spark,
        lambda: output.write_table("typed_ratings", uploads.typed_rows()),
        lambda: output.write_table("unparsed_lines", uploads.quarantine()),
    )
    return result_df


def ingest_form_exports(
    spark: SparkSession, input_dir: str, output: Output
) -> DataFrame:
    """Ingest form exports like ``ingest_score_files``, allowing a quoted multiline ``remark``.

    Each row includes its starting line number, ``first_line``, to locate it in the source file.
    """
    exports = read_score_files(
        spark, input_dir, dialect=FORM_EXPORTS, also=["remark"]
    ).stored()
    result_df, _ = run_in_parallel(
        spark,
        lambda: output.write_table(
            "typed_ratings", exports.typed_rows("first_line", "remark")
        ),
        lambda: output.write_table("unparsed_lines", exports.quarantine()),
    )
    return result_df


def convert_forms(forms_df: DataFrame, output: Output) -> DataFrame:
    """Write ratings as score files to ``form_ratings`` and rejects to ``form_quarantine``."""
    ratings_df = checkpoint(form_ratings(forms_df))
    run_in_parallel(
        forms_df.sparkSession,
        lambda: output.write_csv("form_ratings", ratings_df, quote_all=True),
        lambda: output.write_table("form_quarantine", form_quarantine(forms_df)),
    )
    return ratings_df
