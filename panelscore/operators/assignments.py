"""Assign raters to subjects that still have too few ratings."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.operators.cleaning import Rosters
from panelscore.plans.joins import lookup
from panelscore.plans.materialize import checkpoint, checkpoint_with_metrics
from panelscore.plans.sequences import with_row_index
from panelscore.sources.schemas import PAIR_KEY, SUBJECT_KEY


def plan_top_ups(
    ratings: DataFrame,
    rosters: Rosters,
    min_per_subject: int = 3,
    max_per_rater: int = 2,
) -> DataFrame:
    """Return one row per open ``slot`` of each roster subject, with the assigned rater or null.

    A rater is eligible if they have at least one rating, have not rated this subject, and do not
    share its affiliation. A slot stays unassigned only if every eligible rater already has
    ``max_per_rater`` assignments or is assigned to this subject. ``ratings`` must be materialized
    and validated, and the rosters must include the ``affiliation``.

    In each iteration every subject proposes to a few available raters, who accept up to their
    remaining capacity. Choices are based on key hashes, so the plan is independent of row order.
    """
    counts = ratings.groupBy("subject_id").agg(F.count("*").alias("num_raters"))
    shortfalls = checkpoint(
        rosters.subject_names.rows.join(counts, "subject_id", "left")
        .select(
            *SUBJECT_KEY,
            "subject_affiliation",
            F.zeroifnull("num_raters").alias("num_raters"),
        )
        .withColumn("slots", (min_per_subject - F.col("num_raters")).cast("int"))
        .filter(F.col("num_raters") < min_per_subject)
    )
    active_raters = checkpoint(
        ratings.select("rater_id").distinct().join(rosters.rater_names.rows, "rater_id")
    ).drop("rater_name")
    rated_pairs = lookup(ratings, shortfalls.select("subject_id"), "subject_id", "semi")
    rated_pairs = checkpoint(rated_pairs.select(*PAIR_KEY))

    assignments = rated_pairs.limit(0)
    for iteration in count():
        available_raters = _filter_with_capacity(
            active_raters.withColumn("slots", F.lit(max_per_rater)),
            assignments,
            "rater_id",
        )
        open_subjects = _filter_with_capacity(shortfalls, assignments, "subject_id")
        proposals = _propose_assignments(
            open_subjects,
            available_raters,
            rated_pairs.unionByName(assignments),
            min_per_subject,
            iteration,
        )
        rater_window = Window.partitionBy("rater_id").orderBy(
            F.xxhash64(*PAIR_KEY), "subject_id"
        )
        accepted, metrics = checkpoint_with_metrics(
            proposals.withColumn("turn", F.row_number().over(rater_window))
            # Spark applies the constant limit before the shuffle, which limits skew from hot raters.
            .filter(
                (F.col("turn") <= max_per_rater) & (F.col("turn") <= F.col("room"))
            ).select(*PAIR_KEY),
            rows=F.count("*"),
        )
        if not metrics["rows"]:
            break
        assignments = assignments.unionByName(accepted)

    slot = F.row_number().over(Window.partitionBy("subject_id").orderBy("rater_id"))
    return (
        shortfalls.withColumn("slot", F.explode(F.sequence(F.lit(1), "slots")))
        .join(assignments.withColumn("slot", slot), ["subject_id", "slot"], "left")
        .select("subject_id", "slot", "cohort", "num_raters", "rater_id")
    )


def _filter_with_capacity(df: DataFrame, assignments: DataFrame, key: str) -> DataFrame:
    """Keep raters or subjects with open ``slots``, adding their remaining capacity as ``room``."""
    with_counts = df.join(assignments.groupBy(key).count(), key, "left")
    capacity = F.col("slots") - F.zeroifnull("count")
    return (
        with_counts.withColumn("room", capacity)
        .filter(capacity > 0)
        .drop("slots", "count")
    )


def _propose_assignments(
    subjects: DataFrame,
    raters: DataFrame,
    excluded_pairs: DataFrame,
    min_per_subject: int,
    iteration: int,
) -> DataFrame:
    """Propose an eligible rater, if any, for each open slot, with their capacity in ``room``.

    Raters form a ring sorted by affiliation, so a subject can skip its own affiliation's range. Each
    subject takes ``min_per_subject`` candidates from a hashed start offset, which is enough to
    allow for those it is already paired with.
    """
    sort_hash = F.xxhash64(F.lit(iteration), "rater_id")
    ring = with_row_index(
        raters, "position", "rater_affiliation", sort_hash, "rater_id"
    )
    ring_size = ring.count()
    affiliation_ranges = ring.groupBy(
        F.col("rater_affiliation").alias("subject_affiliation")
    ).agg((F.max("position") + 1).alias("bloc_end"), F.count("*").alias("bloc_size"))
    num_external = ring_size - F.zeroifnull("bloc_size")
    start = F.pmod(F.xxhash64(F.lit(iteration), "subject_id"), num_external)
    position = (
        F.zeroifnull("bloc_end") + (start + F.col("step")) % num_external
    ) % ring_size
    candidates = checkpoint(
        lookup(checkpoint(subjects), affiliation_ranges, "subject_affiliation", "left")
        .withColumn("step", F.explode(F.lit(list(range(min_per_subject)))))
        .filter(F.col("step") < num_external)
        .select(
            "subject_id",
            F.col("room").alias("wanted"),
            "step",
            position.alias("position"),
        )
    )
    candidate_rank = F.row_number().over(
        Window.partitionBy("subject_id").orderBy("step")
    )
    return (
        lookup(candidates, ring, "position")
        .join(excluded_pairs, list(PAIR_KEY), "anti")
        .withColumn("choice", candidate_rank)
        .filter(F.col("choice") <= F.col("wanted"))
    )
