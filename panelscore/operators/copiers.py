"""Exact similarity join for near-duplicate raters, avoiding a full self-join on subject.

A *vote* is a (subject, score) pair, and similar raters must share a known minimum number of votes.
Rare votes generate candidate pairs through a direct self-join. Raters who share only hot
(high-frequency) votes are grouped by their first common vote, then their second, and so on, while
that reduces the number of comparisons. Raters with identical ratings are deduplicated first.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.plans.joins import join_many, lookup, measure_size
from panelscore.plans.materialize import checkpoint, checkpoint_with_metrics, store
from panelscore.plans.skew import compute_partition_count

_VOTE_KEY = ["subject_id", "score"]


def group_identical_raters(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Group raters who have identical ratings, ignoring those with fewer than ``min_ratings``.

    Ratings are compared by count and a 128-bit hash. ``class_id`` is the group's lowest rater ID.
    """
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "subject_id", "score")) for seed in (0, 1)
    )
    fingerprints = checkpoint(
        ratings.groupBy("rater_id")
        .agg(
            F.count("*").alias("num_ratings"),
            F.array(F.count("*"), *hashes).alias("votes"),
        )
        .filter(F.col("num_ratings") >= min_ratings)
    )
    classes = fingerprints.groupBy("votes").agg(
        F.min("rater_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return checkpoint(lookup(fingerprints, classes, "votes").drop("votes"))


def find_similar_raters(
    ratings: DataFrame,
    raters: DataFrame,
    min_shared: int,
    min_agreement: Fraction,
    crowd: int = 64,
) -> DataFrame:
    """Return the rater pairs ``(a, b)`` that meet ``min_shared`` and ``min_agreement``.

    Args:
        raters: the raters to compare, with their ``num_ratings``.
        crowd: a vote with more raters than this is treated as hot. Only affects performance.
    """
    min_matches = math.ceil(min_shared * min_agreement)
    if min_matches < 1:
        raise ValueError("a link must take at least one equal score")
    # Use numeric surrogate keys, ordered by rating count. Pairs of rater addresses would make
    # every row several times wider and slower to compare.
    rater_index = measure_size(
        raters.orderBy("num_ratings", "rater_id").select(
            "rater_id", F.monotonically_increasing_id().alias("number")
        )
    )
    indexed_ratings = lookup(ratings, rater_index, "rater_id")
    votes = store(indexed_ratings.select(F.col("number").alias("rater_id"), *_VOTE_KEY))
    candidates = checkpoint(find_candidate_pairs(votes, min_matches, crowd))
    # Limit fan-out: expand each pair by the less active rater's votes and only look up the other's.
    votes_a = votes.select(
        F.col("rater_id").alias("a"), "subject_id", F.col("score").alias("asked")
    )
    candidate_votes = store(join_many(votes_a, candidates, ["a"]))
    votes_b = votes.select(F.col("rater_id").alias("b"), "subject_id", "score")
    shared_count = F.count("*")
    match_count = F.count_if(F.col("asked") == F.col("score"))
    meets_agreement = (
        match_count * min_agreement.denominator
        >= shared_count * min_agreement.numerator
    )
    similar_pairs = checkpoint(
        lookup(candidate_votes, votes_b, ["b", "subject_id"])
        .groupBy("a", "b")
        .agg(((shared_count >= min_shared) & meets_agreement).alias("linked"))
        .filter("linked")
        .select("a", "b")
    )
    resolved = similar_pairs
    for side in "ab":
        rater_ids = rater_index.selected(F.col("number").alias(side), "rater_id")
        resolved = lookup(resolved, rater_ids, side, skewed_like=similar_pairs)
        resolved = resolved.drop(side).withColumnRenamed("rater_id", side)
    return resolved.select("a", "b")


def find_candidate_pairs(votes: DataFrame, needed: int, crowd: int) -> DataFrame:
    """Return a superset of the pairs sharing ``needed`` votes. ``a`` is the smaller ``rater_id``."""
    votes = votes.select(F.col("rater_id").alias("rater"), *_VOTE_KEY)
    frequencies = votes.groupBy(*_VOTE_KEY).agg(F.count("*").alias("size"))
    enriched = lookup(
        votes, frequencies.filter(F.col("size") > crowd), _VOTE_KEY, "left"
    )
    is_hot = F.col("size").isNotNull()
    hot_counts = (
        enriched.filter(is_hot).groupBy("rater").agg(F.count("*").alias("crowded"))
    )
    enriched = store(
        lookup(enriched, hot_counts, "rater", "left", votes).fillna(0, ["crowded"])
    )
    vote_count = enriched.count()

    hot_votes = enriched.filter(is_hot & (F.col("crowded") >= needed))
    rare_candidates = _find_rare_vote_candidates(
        enriched.filter(~is_hot), needed, vote_count
    )
    hot_candidates = _find_hot_vote_candidates(
        hot_votes, needed, few_meetings=vote_count
    )
    return reduce(DataFrame.unionByName, hot_candidates, rare_candidates).distinct()


def _find_rare_vote_candidates(
    rare_votes: DataFrame, needed: int, vote_count: int
) -> DataFrame:
    """Return pairs whose shared rare votes plus potentially shared hot votes reach ``needed``."""
    # An explicit count stops Spark from coalescing partitions that are small only before the join.
    rare_votes = rare_votes.select(*_VOTE_KEY, "rater", "crowded").repartition(
        compute_partition_count(rare_votes.sparkSession, 2 * vote_count), *_VOTE_KEY
    )
    left, right = (
        rare_votes.toDF(*_VOTE_KEY, side, f"crowded_{side}") for side in "ab"
    )
    return (
        left.join(right.hint("merge"), _VOTE_KEY)
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b", F.least("crowded_a", "crowded_b").alias("crowded"))
        .count()
        .filter(F.col("count") + F.col("crowded") >= needed)
        .select("a", "b")
    )


def _sized(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    return checkpoint(lookup(members, sizes, "group"))


def _pairs_within_groups(
    selected_members: DataFrame, all_members: DataFrame
) -> DataFrame:
    """Pair each selected member with every other member of its group, as ``(a, b)``."""
    others = all_members.select("group", F.col("rater").alias("other"))
    return (
        join_many(selected_members.select("group", "rater"), others, ["group"])
        .filter(F.col("rater") != F.col("other"))
        .select(
            F.least("rater", "other").alias("a"),
            F.greatest("rater", "other").alias("b"),
        )
    )


def _find_hot_vote_candidates(
    hot_votes: DataFrame, needed: int, few_meetings: int
) -> list[DataFrame]:
    """Return candidate pairs covering all raters who share ``needed`` of the given votes.

    Votes are ordered by ascending frequency. A pair's n-th common vote must leave both raters enough
    ``spare`` votes to reach ``needed``. A rater moves to subgroups only if that reduces comparisons,
    and is otherwise paired with the whole group. Splitting stops at ``few_meetings`` comparisons.
    """
    if hot_votes.isEmpty():
        return []
    votes = hot_votes.select(
        "rater", "crowded", F.struct("size", *_VOTE_KEY).alias("vote")
    )
    reverse_rank = F.row_number().over(
        Window.partitionBy("rater").orderBy(F.desc("vote"))
    )
    suffix_votes = votes.select("rater", "vote", reverse_rank.alias("place")).filter(
        f"place < {needed}"
    )
    remaining_count = F.coalesce("place", F.lit(needed)) - 1
    votes = store(
        lookup(votes, suffix_votes, ["rater", "vote"], "left").withColumn(
            "spare", remaining_count
        )
    )

    prefix_votes = votes.filter(F.col("spare") >= needed - 1).withColumnRenamed(
        "vote", "last"
    )
    members = _sized(
        prefix_votes.select(
            "rater", "crowded", "last", F.xxhash64("last").alias("group")
        )
    )
    can_split = F.col("size") > F.col("crowded") - needed + 1
    candidates = []
    for depth in range(2, needed + 1):
        if (members.agg(F.sum("size")).first()[0] or 0) <= few_meetings:
            break
        splittable = members.filter(can_split).withColumnsRenamed(
            {"group": "parent", "size": "before"}
        )
        subgroups, metrics = checkpoint_with_metrics(
            join_many(votes.select("rater", "vote", "spare"), splittable, ["rater"])
            .filter(
                (F.col("vote") > F.col("last")) & (F.col("spare") >= needed - depth)
            )
            .withColumns(
                {"last": F.col("vote"), "group": F.xxhash64("parent", "vote")}
            ),
            rows=F.count("*"),
        )
        if not metrics["rows"]:
            break
        split_cost = F.sum("size").over(Window.partitionBy("parent", "rater"))
        evaluated = checkpoint(
            _sized(subgroups).withColumn("gains", split_cost < F.col("before"))
        )
        unimproved = (
            evaluated.filter("NOT gains")
            .select("parent", "rater", "crowded")
            .distinct()
        )
        finalized = (
            members.filter(~can_split)
            .select("group", "rater", "crowded")
            .union(unimproved)
        )
        candidates.append(_pairs_within_groups(finalized, members))
        members = evaluated.filter("gains").select(*members.columns)
    return [*candidates, _pairs_within_groups(members, members)]
