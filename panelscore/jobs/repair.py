"""Job that corrects misspelled rater addresses in a ratings log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.functions.columns import named
from panelscore.operators.addresses import suggest_addresses
from panelscore.operators.cleaning import Rosters
from panelscore.plans.joins import lookup, measure_size
from panelscore.plans.materialize import checkpoint
from panelscore.plans.parallel import run_in_parallel
from panelscore.plans.skew import HotKeyDetector
from panelscore.sources.inputs import Inputs
from panelscore.sources.schemas import PAIR_KEY
from panelscore.sources.sinks import Output


def repair_log(inputs: Inputs, output: Output) -> DataFrame:
    """Correct unknown addresses that have exactly one match and report the outcome per rating.

    Write the full log to ``repaired_ratings``, plus ``corrections`` and ``still_unknown`` for
    review. Return one row per rating submitted from an unknown address. Its ``outcome`` is
    ``unmatched`` or ``ambiguous`` if the address was not corrected; otherwise it is ``unused``,
    ``replaces`` (supersedes an accepted rating with ``previous_score``) or ``recovered``.
    """
    ratings_df = inputs.ratings
    hot_key_detector = HotKeyDetector(inputs.ratings, ["rater_id"])
    matches, rosters = run_in_parallel(
        ratings_df.sparkSession,
        lambda: measure_size(suggest_addresses(ratings_df, inputs.raters)),
        lambda: Rosters(inputs.raters, inputs.subjects),
    )
    has_unique_match = F.col("candidates") == 1
    corrections = matches.selected(
        "rater_id",
        F.when(has_unique_match, F.col("suggested_id")).alias("_repaired_id"),
        F.col("candidates").alias("_candidates"),
    )
    joined_df = lookup(ratings_df, corrections, "rater_id", "left", hot_key_detector)
    corrected_df = joined_df.withColumn(
        "rater_id", F.coalesce("_repaired_id", "rater_id")
    )
    corrected_df = corrected_df.select(*map(named, ratings_df.columns))
    repaired_df, *_ = run_in_parallel(
        ratings_df.sparkSession,
        lambda: output.write_table("repaired_ratings", corrected_df),
        lambda: output.write_table(
            "corrections", matches.rows.filter(has_unique_match)
        ),
        lambda: output.write_table(
            "still_unknown", matches.rows.filter(~has_unique_match)
        ),
    )

    affected_raters = matches.filtered(has_unique_match).selected(
        F.col("suggested_id").alias("rater_id")
    )
    before_df, after_df = (
        rosters.clean_and_accept(
            checkpoint(lookup(log_df, affected_raters, "rater_id", "semi"))
        )
        for log_df in (ratings_df, repaired_df)
    )
    previous_scores_df = before_df.select(
        *PAIR_KEY, F.col("score").alias("previous_score")
    )
    accepted_df = after_df.join(previous_scores_df, list(PAIR_KEY), "left").select(
        "seq", "previous_score", F.lit(True).alias("kept")
    )
    outcome = (
        F.when(F.col("_candidates") == 0, "unmatched")
        .when(F.col("_candidates") > 1, "ambiguous")
        .when(F.col("kept").isNull(), "unused")
        .when(F.col("previous_score").isNotNull(), "replaces")
        .otherwise("recovered")
    )
    rating_cols = ("seq", "rater_id", "_repaired_id", "subject_id", "score")
    return (
        joined_df.dropna(subset="_candidates")
        .select(*rating_cols, "_candidates")
        .distinct()
        .join(accepted_df, "seq", "left")
        .select(*rating_cols, outcome.alias("outcome"), "previous_score")
        .withColumnsRenamed({"rater_id": "typed_id", "_repaired_id": "repaired_id"})
    )
