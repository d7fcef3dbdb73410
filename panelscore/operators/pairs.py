"""Compute pairwise rater agreement on shared subjects.

Prefix filtering for set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006) gives exact results
without a full self-join on hot subjects. Up to ``min_shared - 1`` of each rater's hottest subjects
form a suffix that is excluded from the self-join, so any qualifying pair must also share a prefix
subject. Suffix subjects are then looked up only for the candidate pairs that can still qualify.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.functions.numbers import to_double, total
from panelscore.plans.joins import SizedTable, lookup, measure_size
from panelscore.plans.materialize import checkpoint, store
from panelscore.plans.skew import compute_partition_count

_PAIR_STAT_COLUMNS = ("shared", "same_score", "abs_diff_sum", "diff_sum")
_MAX_TASKS = 20_000


def pair_agreement(
    ratings: DataFrame,
    min_shared: int = 5,
    min_agreement: Fraction = Fraction(0),
    crowd: int = 24,
    tile_size: int = 512,
) -> DataFrame:
    """Return agreement statistics for rater pairs that meet ``min_shared`` and ``min_agreement``.

    Args:
        ratings: one score per rater and subject. Scanned multiple times.
        crowd: subjects with more raters than this may go in a suffix. Only affects performance.
        tile_size: target raters per block in a subject's self-join. Only affects performance.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")

    def meets_thresholds(extra_matches: Column | int) -> Column:
        shared_count = F.col("shared") + extra_matches
        match_count = F.col("same_score") + extra_matches
        meets_agreement = (
            match_count * min_agreement.denominator
            >= shared_count * min_agreement.numerator
        )
        return (shared_count >= min_shared) & meets_agreement

    frequencies = ratings.groupBy("subject_id").agg(F.count("*").alias("crowd"))
    enriched = lookup(
        ratings, frequencies.filter(F.col("crowd") > crowd), "subject_id", "left"
    )
    raters = measure_size(_index_raters(ratings, enriched, min_shared))
    is_suffix = F.coalesce(
        _subject_frequency_order() >= F.col("border"), F.lit(False)
    ).alias("is_held")
    indexed_ratings = store(
        lookup(enriched, raters, "rater_id", skewed_like=ratings).select(
            "rater", "subject_id", "score", "crowd", "num_held", is_suffix
        )
    )
    prefix_stats = _sum_pair_stats(
        _prefix_pair_stats(indexed_ratings, crowd, tile_size), "num_held"
    )
    candidates = checkpoint(
        prefix_stats.filter(meets_thresholds(F.col("num_held"))).drop("num_held")
    )
    pairs = _sum_pair_stats(
        candidates.unionByName(_suffix_pair_stats(candidates, indexed_ratings))
    )
    return _resolve_rater_ids(
        pairs.filter(meets_thresholds(0)), raters, skewed_like=candidates
    )


def _subject_frequency_order() -> Column:
    """Return a global sort key for subjects by frequency, with non-hot subjects first."""
    return F.struct("crowd", "subject_id")


def _index_raters(
    ratings: DataFrame, enriched: DataFrame, min_shared: int
) -> DataFrame:
    """Assign a suffix start (``border``) and a surrogate key to each rater with enough subjects.

    Keys increase with ``border``, so a shared subject in either rater's suffix is always in the
    suffix of the rater with the smaller key.
    """
    hottest_first = Window.partitionBy("rater_id").orderBy(
        F.desc("crowd"), F.desc("subject_id")
    )
    suffix_bounds = (
        enriched.filter(F.col("crowd").isNotNull())
        .withColumn("place", F.row_number().over(hottest_first))
        # Spark applies this limit before the shuffle, so no task receives all of a rater's ratings.
        .filter(F.col("place") < min_shared)
        .groupBy("rater_id")
        .agg(
            F.min(_subject_frequency_order()).alias("border"),
            F.count("*").alias("num_held"),
        )
    )
    eligible_raters = (
        ratings.groupBy("rater_id")
        .count()
        .filter(F.col("count") >= min_shared)
        .drop("count")
    )
    return (
        eligible_raters.join(suffix_bounds, "rater_id", "left")
        .fillna(0, ["num_held"])
        .orderBy(F.asc_nulls_last("border"), "rater_id")
        .withColumn("rater", F.monotonically_increasing_id())
    )


def _join_side_columns(side: str) -> list[Column]:
    return [
        F.col("rater").alias(side),
        F.col("subject_id"),
        F.col("score").alias(f"{side}_score"),
    ]


def _to_pair_stats(rating_pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Map each pair of ratings on a shared subject to its contribution to the pair statistics."""
    diff = to_double("one_score") - to_double("other_score")
    return rating_pairs.select(
        "one",
        "other",
        *extra_columns,
        F.lit(1).alias("shared"),
        (F.col("one_score") == F.col("other_score")).cast("int").alias("same_score"),
        F.abs(diff).alias("abs_diff_sum"),
        diff.alias("diff_sum"),
    )


def _sum_pair_stats(pair_stats: DataFrame, *extra_keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _PAIR_STAT_COLUMNS)
    return pair_stats.groupBy("one", "other", *extra_keys).agg(*sums)


def _prefix_pair_stats(
    indexed_ratings: DataFrame, crowd: int, tile_size: int
) -> DataFrame:
    """Compute pair statistics for subjects in both raters' prefixes; ``one`` has the smaller key.

    To limit skew, the raters of a subject that is still large are hashed into blocks. Each pair of
    blocks is joined as a separate tile, so no task processes the whole subject.
    """
    num_blocks = F.coalesce(F.ceil(F.col("crowd") / tile_size), F.lit(1))
    tile_key = ["subject_id", "one_block", "other_block"]
    prefix_ratings = indexed_ratings.filter(~F.col("is_held"))
    # Size partitions by estimated join output, assuming crowd / 2 raters per non-hot subject.
    estimated_rows = prefix_ratings.agg(
        total(F.coalesce("crowd", F.lit(crowd // 2)))
    ).first()[0]
    num_partitions = min(
        compute_partition_count(indexed_ratings.sparkSession, estimated_rows // 2),
        _MAX_TASKS,
    )

    def build_join_side(side: str, opposite: str, *extra_columns: str) -> DataFrame:
        block_id = F.pmod(F.xxhash64("rater"), num_blocks).alias(f"{side}_block")
        opposite_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias(
            f"{opposite}_block"
        )
        # An explicit count stops Spark from coalescing partitions that are small only before the join.
        replicated = prefix_ratings.select(
            *_join_side_columns(side), *extra_columns, block_id, opposite_blocks
        )
        return replicated.repartition(num_partitions, *tile_key)

    joined = build_join_side("one", "other", "num_held").join(
        build_join_side("other", "one").hint("merge"), tile_key
    )
    return _to_pair_stats(joined.filter(F.col("one") < F.col("other")), "num_held")


def _suffix_pair_stats(candidates: DataFrame, indexed_ratings: DataFrame) -> DataFrame:
    """Compute pair statistics for subjects in the suffix of ``one`` that ``other`` also rated."""
    suffix_scores = indexed_ratings.filter("is_held").select(*_join_side_columns("one"))
    hot_subject_scores = indexed_ratings.filter(F.col("crowd").isNotNull()).select(
        *_join_side_columns("other")
    )
    candidate_scores = store(
        lookup(candidates.select("one", "other"), suffix_scores, "one")
    )
    return _to_pair_stats(
        lookup(candidate_scores, hot_subject_scores, ["other", "subject_id"])
    )


def _resolve_rater_ids(
    pairs: DataFrame, raters: SizedTable, skewed_like: DataFrame
) -> DataFrame:
    for side in ("one", "other"):
        rater_ids = raters.selected(
            F.col("rater").alias(side), F.col("rater_id").alias(f"{side}_id")
        )
        pairs = lookup(pairs, rater_ids, side, skewed_like=skewed_like)
    diff_sum = F.col("diff_sum")
    a_minus_b_sum = F.when(F.col("one_id") < F.col("other_id"), diff_sum).otherwise(
        0 - diff_sum
    )
    return pairs.select(
        F.least("one_id", "other_id").alias("rater_a"),
        F.greatest("one_id", "other_id").alias("rater_b"),
        "shared",
        "same_score",
        (F.col("abs_diff_sum") / F.col("shared")).alias("mean_abs_diff"),
        (a_minus_b_sum / F.col("shared")).alias("mean_diff"),
    )
