"""Subject ranks and percentiles, and the reports derived from them."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import DEFAULT_SHORTLIST, RATING_SHARE, ShortlistConfig
from panelscore.functions.numbers import correlation, to_double, round_stable
from panelscore.operators.scoring import (
    score_without_rating,
    subject_scores,
    subject_totals,
)
from panelscore.plans.joins import lookup
from panelscore.plans.materialize import checkpoint
from panelscore.plans.ranking import RankSpec, with_ranks
from panelscore.sources.schemas import SUBJECT_KEY

_RANK_ORDERS = {
    "all_weighted": RankSpec("weighted_score"),
    "all_plain": RankSpec("unweighted_score"),
    "cohort_weighted": RankSpec("weighted_score", ["cohort"]),
    "cohort_plain": RankSpec("unweighted_score", ["cohort"]),
}

# Maps each rank metric to its SQL expression over the rankings in _RANK_ORDERS.
RANK_FIGURES = {
    "rank": "all_weighted.rank",
    "unweighted_rank": "all_plain.rank",
    "rank_diff": "all_plain.rank - all_weighted.rank",
    "percentile": "all_weighted.percentile",
    "cohort_rank": "cohort_weighted.rank",
    "cohort_percentile": "cohort_weighted.percentile",
    "cohort_unweighted_rank": "cohort_plain.rank",
    "cohort_rank_diff": "cohort_plain.rank - cohort_weighted.rank",
}


def rank_subjects(scores: DataFrame, *metrics: str) -> DataFrame:
    """Add the given ``RANK_FIGURES`` (all by default), computing only the rankings they require.

    Tied subjects share the best rank and the average percentile. A positive rank difference means
    that weighting improved the subject's rank.
    """
    exprs = {metric: RANK_FIGURES[metric] for metric in metrics or RANK_FIGURES}
    rank_specs = {
        name: spec
        for name, spec in _RANK_ORDERS.items()
        if name in " ".join(exprs.values())
    }
    metric_cols = (F.expr(expr).alias(metric) for metric, expr in exprs.items())
    return with_ranks(scores, **rank_specs).select(*scores.columns, *metric_cols)


def seat_count(num_candidates: Column, config: ShortlistConfig) -> Column:
    return F.ceil(num_candidates / config.one_in)


def rank_eligible_subjects(
    scores: DataFrame, config: ShortlistConfig = DEFAULT_SHORTLIST
) -> DataFrame:
    """Keep subjects with enough raters, adding cohort rank (``place``) and quota (``seats``)."""
    eligible = scores.filter(F.col("num_raters") >= config.min_raters)
    return checkpoint(
        with_ranks(eligible, standing=RankSpec("weighted_score", ["cohort"])).select(
            *scores.columns,
            F.col("standing.rank").alias("place"),
            seat_count(F.col("standing.size"), config).alias("seats"),
        )
    )


def is_shortlisted() -> Column:
    return F.col("place") <= F.col("seats")


def build_shortlist(
    scores: DataFrame, config: ShortlistConfig = DEFAULT_SHORTLIST
) -> DataFrame:
    """Return the shortlist, including ties at the cutoff, with each cohort's best excluded score."""
    ranked = rank_eligible_subjects(
        scores.select(*SUBJECT_KEY, "num_raters", "weighted_score"), config
    )
    max_excluded = F.max("weighted_score").alias("best_left_out")
    cutoffs = ranked.filter(~is_shortlisted()).groupBy("cohort").agg(max_excluded)
    return lookup(ranked.filter(is_shortlisted()), cutoffs, "cohort", "left")


def find_pivotal_ratings(
    weighted: DataFrame,
    config: ShortlistConfig = DEFAULT_SHORTLIST,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Find ratings whose removal would change a subject's shortlist status, all else held fixed.

    The effect is ``keeps_in`` if a shortlisted subject would have too few raters without the rating,
    or fall below the next candidate's score (``rival_score``). It is ``keeps_out`` if an excluded
    subject would reach the lowest shortlisted score and still have enough raters.
    """
    ranked = rank_eligible_subjects(
        subject_scores(weighted, also=subject_totals()), config
    )
    score = F.col("weighted_score")
    leave_one_out_score = score_without_rating()
    min_included = F.min(F.when(is_shortlisted(), score))
    max_excluded = F.max(F.when(~is_shortlisted(), score))
    has_cutoff_tie = F.count_if(is_shortlisted()) > F.max("seats")
    cutoffs = ranked.groupBy("cohort").agg(
        min_included.alias("last_in"),
        F.when(has_cutoff_tie, min_included).otherwise(max_excluded).alias("next_in"),
    )
    shortlisted_without_rating = (F.col("num_raters") > config.min_raters) & F.coalesce(
        leave_one_out_score >= F.col("rival_score"), leave_one_out_score.isNotNull()
    )
    candidates = lookup(ranked, cutoffs, "cohort").select(
        "subject_id",
        "num_raters",
        "subject_points",
        "subject_units",
        "weighted_score",
        is_shortlisted().alias("seated"),
        F.when(is_shortlisted(), F.col("next_in"))
        .otherwise(F.col("last_in"))
        .alias("rival_score"),
    )
    return (
        lookup(weighted, candidates, "subject_id", skewed_like=skewed_like)
        .filter(F.col("seated") != shortlisted_without_rating)
        .select(
            *SUBJECT_KEY,
            "rater_id",
            "score",
            F.when(F.col("seated"), "keeps_in").otherwise("keeps_out").alias("effect"),
            "weighted_score",
            leave_one_out_score.alias("score_without"),
            "rival_score",
        )
    )


def get_top_rank_movers(scores: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` subjects by rank change due to weighting, per cohort and direction."""
    rank_diff = F.col("cohort_rank_diff")
    # Spark applies the group limit before the shuffle, so no task receives an entire cohort.
    top_n_window = Window.partitionBy("cohort", "direction").orderBy(
        -F.abs(rank_diff), "subject_id"
    )
    return (
        rank_subjects(
            scores, "cohort_rank", "cohort_unweighted_rank", "cohort_rank_diff"
        )
        .filter(rank_diff != 0)
        .withColumn("direction", F.when(rank_diff > 0, "up").otherwise("down"))
        .withColumn("place", F.row_number().over(top_n_window))
        .filter(F.col("place") <= top_n)
    )


def blend_with_discussion_scores(
    weighted: DataFrame,
    discussion_scores: DataFrame,
    rating_share: Fraction | float = RATING_SHARE,
) -> DataFrame:
    """Blend the weighted and discussion scores, both scaled to 0..1, and rank the result.

    The blend is computed over a common denominator, so equal results tie exactly even when they
    come from different weighted and discussion scores.
    """
    share = Fraction(rating_share).limit_denominator(1_000_000)
    if not 0 <= share <= 1:
        raise ValueError("rating_share must lie between 0 and 1")
    rating_weight = share.numerator
    discussion_weight = share.denominator - share.numerator
    points = F.col("subject_points")
    units = to_double("subject_units")
    rating_term = rating_weight * (points - units)
    discussion_term = 2 * discussion_weight * (F.col("discussion_score") + 1) * units
    final_score = F.try_divide(
        rating_term + discussion_term, 4 * share.denominator * units
    )
    blended = (
        subject_scores(weighted, also=subject_totals())
        .join(discussion_scores, "subject_id", "left")
        .select(
            *SUBJECT_KEY,
            "weighted_score",
            "discussion_score",
            final_score.alias("final_score"),
        )
    )
    ranked = with_ranks(
        blended,
        overall=RankSpec("final_score"),
        in_cohort=RankSpec("final_score", ["cohort"]),
    )
    return ranked.select(
        *blended.columns,
        F.col("overall.rank").alias("final_rank"),
        F.col("in_cohort.rank").alias("cohort_final_rank"),
    )


def summarize_discussions_by_band(
    scores: DataFrame, discussion_scores: DataFrame, num_bands: int = 10
) -> DataFrame:
    """Summarize discussion outcomes per cohort and rank ``band``, where band 1 is the best."""
    ranked = with_ranks(
        scores.select(*SUBJECT_KEY, "weighted_score"),
        standing=RankSpec("weighted_score", ["cohort"]),
    )
    band = (
        F.floor((F.col("standing.rank") - 1) * num_bands / F.col("standing.size")) + 1
    )
    discussion_score = F.col("discussion_score")
    return (
        ranked.join(discussion_scores, "subject_id", "left")
        .groupBy("cohort", band.alias("band"))
        .agg(
            F.count("*").alias("num_subjects"),
            F.avg("weighted_score").alias("mean_score"),
            F.count_if(discussion_score < 0).alias("num_against"),
            F.count_if(discussion_score == 0).alias("num_neutral"),
            F.count_if(discussion_score > 0).alias("num_for"),
            F.avg(discussion_score).alias("mean_verdict"),
        )
    )


def compute_rank_agreement(scores: DataFrame, *methods: str) -> DataFrame:
    """Compute the Spearman correlation and rank shifts for each pair of score columns."""
    ranked = with_ranks(
        scores.select(*(round_stable(method).alias(method) for method in methods)),
        **{f"by_{method}": RankSpec(method) for method in methods},
    )

    def compare_methods(method_a: str, method_b: str) -> Column:
        rank_a = F.col(f"by_{method_a}.position")
        rank_b = F.col(f"by_{method_b}.position")
        return F.struct(
            F.lit(method_a).alias("method_a"),
            F.lit(method_b).alias("method_b"),
            F.count("*").alias("num_subjects"),
            round_stable(correlation(rank_a, rank_b)).alias("rank_correlation"),
            F.avg(F.abs(rank_a - rank_b)).alias("mean_shift"),
            F.max(F.abs(rank_a - rank_b)).alias("max_shift"),
        )

    comparisons = F.array(
        *(compare_methods(*pair) for pair in combinations(sorted(methods), 2))
    )
    return (
        ranked.agg(comparisons.alias("comparisons"))
        .select(F.inline("comparisons"))
        .filter(F.col("num_subjects") > 0)
    )
