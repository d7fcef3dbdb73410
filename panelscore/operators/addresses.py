"""Fuzzy matching of mistyped rater addresses against the roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.functions.text import folded_address
from panelscore.plans.joins import join_many, lookup
from panelscore.plans.materialize import checkpoint, store

# Cap the number of segments per address to keep the cost linear in the address length.
_MAX_SEGMENTS = 48


def suggest_addresses(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Suggest a roster address within one edit of each unmatched one, ignoring case and spaces.

    ``candidates`` counts the matches at the minimum edit ``distance``, and ``suggested_id`` is the
    first of them in sort order.
    """
    addresses = checkpoint(
        ratings.select("rater_id", F.lit(False).alias("listed"))
        .unionByName(raters.select("rater_id", F.lit(True).alias("listed")))
        .filter(F.col("rater_id").isNotNull())
        .groupBy("rater_id")
        .agg(F.bool_or("listed").alias("listed"))
        .withColumn("folded", folded_address("rater_id"))
    )
    roster = store(
        addresses.filter("listed")
        .groupBy(F.col("folded").alias("listed_as"))
        .agg(F.min("rater_id").alias("suggested_id"), F.count("*").alias("candidates"))
    )
    unmatched = addresses.filter(~F.col("listed"))
    best_matches = _find_closest_matches(unmatched.select("folded").distinct(), roster)
    return lookup(unmatched, best_matches, "folded", "left").select(
        "rater_id",
        "suggested_id",
        "distance",
        F.zeroifnull("candidates").alias("candidates"),
    )


def _find_closest_matches(unmatched: DataFrame, roster: DataFrame) -> DataFrame:
    """Find the closest match within one edit, joining on blocking keys to avoid a cross join.

    A single edit affects one segment of the roster address, so masking that segment makes the two
    strings equal. Each unmatched address gets keys for all three lengths its match could have.
    """
    lengths = F.sequence(
        F.greatest(F.length("folded") - 1, F.lit(0)), F.length("folded") + 1
    )
    probes = _with_blocking_keys(
        unmatched.withColumn("length", F.explode(lengths)), "folded"
    )
    targets = _with_blocking_keys(
        roster.withColumn("length", F.length("listed_as")), "listed_as"
    )
    distance = F.levenshtein("folded", "listed_as", threshold=1).alias("distance")
    return (
        join_many(targets, probes, ["blanking"])
        .select("folded", *roster.columns, distance)
        .filter(F.col("distance") >= 0)
        .distinct()
        .groupBy("folded", "distance")
        .agg(
            F.min("suggested_id").alias("suggested_id"),
            F.sum("candidates").alias("candidates"),
        )
        .groupBy("folded")
        .agg(F.min(F.struct("distance", "suggested_id", "candidates")).alias("best"))
        .select("folded", "best.*")
    )


def _with_blocking_keys(df: DataFrame, text: str) -> DataFrame:
    length = F.col("length")
    segment = F.col("segment")
    num_segments = F.least(F.greatest(length, F.lit(1)), F.lit(_MAX_SEGMENTS))

    def get_offset(index: Column) -> Column:
        return F.floor(index.cast("bigint") * length / num_segments).cast("int")

    prefix = F.left(text, get_offset(segment))
    suffix = F.right(text, length - get_offset(segment + 1))
    return (
        df.withColumn("segment", F.explode(F.sequence(F.lit(0), num_segments - 1)))
        .withColumn("blanking", F.xxhash64(length, segment, prefix, suffix))
        .drop("length", "segment")
    )
