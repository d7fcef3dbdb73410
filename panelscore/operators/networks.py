"""Use connected components to find voting blocs among raters and disjoint panels among subjects."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.operators.copiers import find_similar_raters, group_identical_raters
from panelscore.plans.components import connected_components
from panelscore.plans.joins import lookup, measure_size
from panelscore.plans.materialize import checkpoint, store


def voting_blocs(
    ratings: DataFrame, min_shared: int = 10, min_agreement: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Return the bloc ID, bloc size and degree (``links``) of each rater with a near-duplicate."""
    raters = group_identical_raters(ratings, min_shared)
    representatives = raters.filter(F.col("rater_id") == F.col("class_id"))
    edges = checkpoint(
        find_similar_raters(ratings, representatives, min_shared, min_agreement)
    )
    self_loops = (
        representatives.filter(F.col("class_size") > 1)
        .select("class_id", "class_id")
        .toDF("a", "b")
    )
    class_sizes = representatives.select(F.col("class_id").alias("b"), "class_size")
    degrees = (
        lookup(edges.union(edges.select("b", "a")).union(self_loops), class_sizes, "b")
        .groupBy(F.col("a").alias("node"))
        .agg(
            (F.sum("class_size") - F.count_if(F.col("a") == F.col("b"))).alias("links")
        )
    )
    components = connected_components(edges.union(self_loops)).join(degrees, "node")
    members = checkpoint(
        lookup(raters, components.withColumnRenamed("node", "class_id"), "class_id")
    )
    blocs = members.groupBy("component").agg(
        F.min("rater_id").alias("bloc_id"), F.count("*").alias("bloc_size")
    )
    return lookup(members, blocs, "component").select(
        "rater_id", "bloc_id", "bloc_size", "links"
    )


def panel_components(ratings: DataFrame) -> DataFrame:
    """Return each subject's connected component, where subjects are linked by shared raters.

    Each rater's subjects link to that rater's lowest subject ID, requiring only one edge per rating.
    """
    min_subjects = measure_size(
        ratings.groupBy("rater_id").agg(F.min("subject_id").alias("b"))
    )
    edges = lookup(ratings, min_subjects, "rater_id").select(
        F.col("subject_id").alias("a"), "b"
    )
    rater_counts = min_subjects.rows.groupBy(F.col("b").alias("node")).agg(
        F.count("*").alias("raters")
    )
    members = connected_components(store(edges))
    components = (
        members.join(rater_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("component_id"),
            F.count("*").alias("component_subjects"),
            F.sum("raters").alias("component_raters"),
        )
    )
    return lookup(members, components, "component").select(
        F.col("node").alias("subject_id"),
        "component_id",
        "component_subjects",
        "component_raters",
    )
