"""Individual steps of the main job, for tracing how a published metric was computed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.config import DEFAULT_METHOD
from panelscore.functions.columns import all_not_null
from panelscore.jobs.leaderboard import publish_leaderboard, publish_rater_report
from panelscore.operators import (
    cleaning,
    extremes,
    profiles,
    rescaling,
    scoring,
    standings,
)
from panelscore.plans.joins import lookup
from panelscore.plans.latest import get_latest_records
from panelscore.plans.materialize import checkpoint
from panelscore.queries.loading import (
    EXPORT_READ_OPTIONS,
    export_tables,
    load_accepted,
    load_panel,
    load_weighting,
)
from panelscore.queries.standings import score_summary
from panelscore.sources import inputs, schemas
from panelscore.sources.inputs import INPUT_TABLES, read_csv, read_table, table_path
from panelscore.sources.schemas import PROFILE_KEY, SUBJECT_KEY
from panelscore.sources.sinks import Output


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings and both rosters after a lossless CSV round trip."""
    csv_inputs = inputs.read_inputs(
        spark, *export_tables(spark, data_dir, *INPUT_TABLES), EXPORT_READ_OPTIONS
    )
    ratings = csv_inputs.ratings.select(
        F.col("seq.own_seq").alias("seq"), *schemas.RATINGS
    )
    tables = (
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in zip(
            INPUT_TABLES, (ratings, csv_inputs.raters, csv_inputs.subjects), strict=True
        )
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def load_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input table's total rows and rows with no nulls in its declared columns."""

    def count_rows(
        name: str, df: DataFrame, declared_cols: schemas.Columns
    ) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("num_rows"),
            F.count_if(all_not_null(declared_cols)).alias("filled_rows"),
        )

    tables = inputs.read_inputs(
        spark, *(table_path(data_dir, name) for name in INPUT_TABLES)
    )
    return (
        count_rows("ratings", tables.ratings, schemas.RATINGS)
        .unionByName(count_rows("raters", tables.raters, schemas.RATERS))
        .unionByName(count_rows("subjects", tables.subjects, schemas.SUBJECTS))
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ratings with a null in any column."""
    return cleaning.drop_incomplete(read_table(spark, data_dir, "ratings"))


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by rater and subject, keeping the last row to arrive even if incomplete."""
    return get_latest_records(read_table(spark, data_dir, "ratings"), schemas.PAIR_KEY)


def attach_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted rating with its subject's cohort."""
    return load_accepted(spark, data_dir).select("rater_id", *SUBJECT_KEY, "score")


def rater_score_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each score per rater and cohort."""
    return profiles.score_shares(load_accepted(spark, data_dir))


def rater_share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each rater's per-cohort distribution into one column per score level."""
    return profiles.share_matrix(rater_score_shares(spark, data_dir))


def rater_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each rater's score distribution from the cohort baseline."""
    return (
        load_weighting(spark, data_dir)
        .profiles()
        .select(*PROFILE_KEY, "num_ratings", "deviation")
    )


def deviation_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each rater's deviation to a weight, per cohort."""
    return (
        load_weighting(spark, data_dir)
        .profiles()
        .select(*PROFILE_KEY, "deviation", "weight")
    )


def rater_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rater's mean score across all cohorts."""
    return extremes.rater_means(load_accepted(spark, data_dir))


def attach_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted rating with its rater's weight, summed across that rater's cohorts."""
    panel = load_panel(spark, data_dir)
    weight = F.col("units") / panel.method.tiers.units_per_weight
    return panel.weighted_ratings.select(*schemas.RATINGS, weight.alias("weight"))


def subject_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's unweighted mean score."""
    scores = scoring.unweighted_scores(load_accepted(spark, data_dir))
    return scores.select("subject_id", "unweighted_score")


def subject_rater_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raters per subject."""
    return scoring.unweighted_scores(load_accepted(spark, data_dir)).select(
        "subject_id", "num_raters"
    )


def rated_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster subjects that have at least one rater, with their names."""
    panel = load_panel(spark, data_dir)
    scores_with_names = panel.with_subject_names(
        scoring.unweighted_scores(panel.ratings)
    )
    return scores_with_names.select(*schemas.SUBJECTS, "num_raters")


def subject_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's weighted mean score using its raters' weights."""
    return load_panel(spark, data_dir).scores().select("subject_id", "weighted_score")


def subject_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's name, weighted and unweighted scores, and rater count."""
    panel = load_panel(spark, data_dir)
    return panel.with_subject_names(panel.scores())


def subject_centered_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's mean score before and after centering raters on a common mean."""
    return rescaling.centered_scores(
        rescaling.center_ratings(load_panel(spark, data_dir).ratings)
    )


def subject_score_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of each subject's accepted scores."""
    return scoring.score_spread(load_accepted(spark, data_dir)).select(
        "subject_id", "score_stddev"
    )


def subject_rater_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each subject's raters by name, with one row per rater."""
    panel = load_panel(spark, data_dir)
    ratings_with_names = lookup(panel.ratings, panel.rosters.rater_names, "rater_id")
    return ratings_with_names.select("subject_id", "rater_id", "rater_name")


def _extremes_by_address(ratings: DataFrame) -> DataFrame:
    agg_exprs = extremes.extreme_columns(DEFAULT_METHOD.seed, "rater_id")
    return ratings.groupBy("subject_id").agg(*agg_exprs)


def subject_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's min and max score, each with the address of one rater who gave it."""
    return _extremes_by_address(load_accepted(spark, data_dir))


def attach_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's scores with its min and max ratings and their raters' addresses."""
    panel = load_panel(spark, data_dir)
    return panel.scores(also=extremes.extreme_columns(panel.method.seed, "rater_id"))


def resolve_rater_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's min and max scores with rater addresses resolved to names."""
    panel = load_panel(spark, data_dir)
    extremes_df = checkpoint(_extremes_by_address(panel.ratings))
    return extremes.resolve_rater_names(extremes_df, panel.rosters.rater_names)


def rank_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's scores with all ranks and percentiles."""
    return standings.rank_subjects(load_panel(spark, data_dir).scores())


def _rank_by_weighted_score(
    spark: SparkSession, data_dir: str, figure: str
) -> DataFrame:
    scores = load_panel(spark, data_dir).scores()
    return standings.rank_subjects(
        scores.select(*SUBJECT_KEY, "weighted_score"), figure
    )


def _rank_by_unweighted_score(
    spark: SparkSession, data_dir: str, figure: str
) -> DataFrame:
    scores = scoring.unweighted_scores(load_accepted(spark, data_dir))
    return standings.rank_subjects(
        scores.select(*SUBJECT_KEY, "unweighted_score"), figure
    )


def weighted_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subjects by weighted score; ties share the best rank."""
    return _rank_by_weighted_score(spark, data_dir, "rank")


def weighted_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's percentile by weighted score; ties share the average."""
    return _rank_by_weighted_score(spark, data_dir, "percentile")


def cohort_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subjects by weighted score within each cohort."""
    return _rank_by_weighted_score(spark, data_dir, "cohort_rank")


def cohort_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's percentile by weighted score within its cohort."""
    return _rank_by_weighted_score(spark, data_dir, "cohort_percentile")


def unweighted_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subjects by unweighted mean score."""
    return _rank_by_unweighted_score(spark, data_dir, "unweighted_rank")


def cohort_unweighted_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subjects by unweighted mean score within each cohort."""
    return _rank_by_unweighted_score(spark, data_dir, "cohort_unweighted_rank")


def rank_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's rank gain due to weighting."""
    rank_cols = ("rank", "unweighted_rank", "rank_diff")
    scores = load_panel(spark, data_dir).scores()
    return standings.rank_subjects(scores, *rank_cols).select("subject_id", *rank_cols)


def cohort_rank_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's rank gain within its cohort due to weighting."""
    rank_cols = ("cohort_rank", "cohort_unweighted_rank", "cohort_rank_diff")
    scores = load_panel(spark, data_dir).scores()
    return standings.rank_subjects(scores, *rank_cols).select(*SUBJECT_KEY, *rank_cols)


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean weighted and unweighted scores across all subjects."""
    return (
        score_summary(spark, data_dir)
        .filter(F.col("scope") == "all")
        .drop("scope", "cohort")
    )


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean weighted and unweighted subject scores per cohort."""
    return (
        score_summary(spark, data_dir).filter(F.col("scope") == "cohort").drop("scope")
    )


def leaderboard_csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the leaderboard to CSV and read it back."""
    output = Output.at(spark, output_dir)
    leaderboard = publish_leaderboard(load_panel(spark, data_dir), output)
    return read_csv(spark, output.path("leaderboard"), leaderboard.schema)


def rater_report_csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rater report to CSV, read it back and sum the off-scale shares."""
    output = Output.at(spark, output_dir)
    report = publish_rater_report(load_weighting(spark, data_dir), output)
    return profiles.collapse_off_scale_shares(
        read_csv(spark, output.path("rater_report"), report.schema)
    )
