"""Data quality checks and repairs for the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelscore.jobs.repair import repair_log
from panelscore.operators import checks
from panelscore.operators.addresses import suggest_addresses
from panelscore.operators.assignments import plan_top_ups
from panelscore.operators.cleaning import Rosters
from panelscore.operators.forms import find_mistyped_entries
from panelscore.panel import Panel
from panelscore.plans.materialize import store
from panelscore.sources.inputs import read_season, read_table
from panelscore.sources.schemas import PAIR_KEY
from panelscore.sources.sinks import Output


def input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six key integrity checks that a strict run must pass before publishing."""
    return checks.input_gate(read_season(spark, data_dir))


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each declared column exists with the expected type, and count its nulls."""
    return checks.schema_check(read_season(spark, data_dir))


def mistyped_value_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw form values, such as 4.5, that would fail a strict run."""
    return find_mistyped_entries(read_table(spark, data_dir, "rating_forms"))


def orphan_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rater addresses that appear in the ratings but not on the roster."""
    ratings = read_table(spark, data_dir, "ratings")
    return checks.orphan_raters(ratings, read_table(spark, data_dir, "raters"))


def orphan_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subject IDs that appear in the ratings but not on the roster."""
    ratings = read_table(spark, data_dir, "ratings")
    return checks.orphan_subjects(ratings, read_table(spark, data_dir, "subjects"))


def orphan_rater_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely roster match for each unknown rater address."""
    ratings = read_table(spark, data_dir, "ratings")
    return suggest_addresses(ratings, read_table(spark, data_dir, "raters"))


def repair_ratings_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct unambiguous address typos and report the outcome for each orphan rater's ratings."""
    return repair_log(read_season(spark, data_dir), Output.at(spark, output_dir))


def roster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rater and subject roster entries and their conflicting fields."""
    raters = read_table(spark, data_dir, "raters")
    return checks.roster_conflicts(raters, read_table(spark, data_dir, "subjects"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster subjects with under three accepted ratings and raters with under ten."""
    inputs = read_season(spark, data_dir)
    panel = Panel.of(inputs)
    return checks.coverage_gaps(inputs.ratings, panel.ratings, panel.rosters)


def top_up_assignments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_subject: int = 3,
    per_rater: int = 2,
) -> DataFrame:
    """Assign raters with no conflict of interest to subjects that have too few ratings."""
    inputs = read_season(spark, data_dir)
    rosters = Rosters(inputs.raters, inputs.subjects, carry=["affiliation"])
    ratings = store(rosters.clean_and_accept(inputs.ratings).select(*PAIR_KEY))
    assignments = plan_top_ups(ratings, rosters, per_subject, per_rater)
    return Output.at(spark, output_dir).write_table("top_up_plan", assignments)
