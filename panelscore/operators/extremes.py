"""Find the lowest and highest scores and the raters who gave them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.functions.columns import alias_columns, named
from panelscore.plans.joins import SizedTable, join_unique, lookup, measure_size
from panelscore.plans.materialize import checkpoint
from panelscore.plans.skew import HotKeyDetector

_TIEBREAKER_RANGE = 10**18


def _tiebreaker(seed: int, side: str) -> Column:
    """Return a uniform pseudorandom tiebreaker per rating, deterministic for a given seed."""
    return F.pmod(
        F.xxhash64(F.lit(seed), F.lit(side), "subject_id", "rater_id"),
        _TIEBREAKER_RANGE,
    )


def with_tiebreakers(ratings: DataFrame, seed: int) -> DataFrame:
    """Add low and high tiebreaker columns, which are cheaper to shuffle than a rater address."""
    return ratings.withColumns(
        {f"{side}_lot": _tiebreaker(seed, side) for side in ("low", "high")}
    )


def extreme_columns(seed: int, label: str = "rater_name") -> list[Column]:
    """Return aggregates for a subject's min and max scores, each with a sampled rater's ``label``."""
    return _aggregate_extremes(lambda side: _tiebreaker(seed, side), label)


def extremes_by_tiebreakers(label: str = "rater_name") -> list[Column]:
    """Return the ``extreme_columns`` aggregates using the columns added by ``with_tiebreakers``."""
    return _aggregate_extremes(lambda side: F.col(f"{side}_lot"), label)


def _aggregate_extremes(
    get_tiebreaker: Callable[[str], Column], label: str
) -> list[Column]:
    """Return min and max score aggregates, each with the ``label`` selected by the tiebreaker.

    Score and tiebreaker are packed into one number. With a numeric label the aggregation buffer is
    therefore fixed-width, so Spark can avoid a sort-based aggregation.
    """

    def build_sort_key(side: str) -> Column:
        return F.col("score").cast("decimal(19)") * _TIEBREAKER_RANGE + get_tiebreaker(
            side
        )

    return [
        F.min_by(label, build_sort_key("low")).alias("lowest_rater"),
        F.min("score").alias("lowest_score"),
        F.max_by(label, build_sort_key("high")).alias("highest_rater"),
        F.max("score").alias("highest_score"),
    ]


def _select_low_and_high(
    score_stats: DataFrame, low: Mapping[str, str], high: Mapping[str, str]
) -> DataFrame:
    """Select fields from each subject's min and max score rows, given one row per subject and score."""

    def build_side_struct(
        side: str, agg_func: Callable[..., Column], fields: Mapping[str, str]
    ) -> Column:
        aggregates = {
            field: agg_func(source, "score") for field, source in fields.items()
        }
        return F.struct(F.lit(side).alias("side"), *alias_columns(aggregates))

    sides = F.array(
        build_side_struct("low", F.min_by, low),
        build_side_struct("high", F.max_by, high),
    ).alias("sides")
    return (
        score_stats.groupBy("subject_id")
        .agg(sides)
        .select("subject_id", F.inline("sides"))
    )


def sample_speakers(ratings: DataFrame, seed: int = 0) -> DataFrame:
    """Return the extreme score, its rater count and one sampled rater per subject and side."""
    score_stats = ratings.groupBy("subject_id", "score").agg(
        F.count("*").alias("times"),
        F.min_by("rater_id", _tiebreaker(seed, "low")).alias("if_low"),
        F.max_by("rater_id", _tiebreaker(seed, "high")).alias("if_high"),
    )
    fields = {"score": "score", "candidates": "times"}
    return _select_low_and_high(
        score_stats, fields | {"rater_id": "if_low"}, fields | {"rater_id": "if_high"}
    )


def extreme_ratings(
    ratings: DataFrame, rater_names: DataFrame | SizedTable
) -> DataFrame:
    """Return every rating equal to its subject's lowest or highest score, with the rater's name."""
    score_stats = ratings.groupBy("subject_id", "score").agg(
        F.count("*").alias("times")
    )
    fields = {"score": "score", "tied_raters": "times"}
    extremes = lookup(
        ratings,
        _select_low_and_high(score_stats, fields, fields),
        ["subject_id", "score"],
    )
    return lookup(
        extremes, rater_names, "rater_id", "left", skewed_like=ratings
    ).select("subject_id", "side", "rater_id", "rater_name", "score", "tied_raters")


def resolve_rater_names(
    df: DataFrame,
    rater_names: DataFrame | SizedTable,
    columns: Sequence[str] = ("lowest_rater", "highest_rater"),
    key: str = "rater_id",
) -> DataFrame:
    """Replace rater keys with names in any ``columns`` present. Unknown raters become null."""
    names = measure_size(rater_names)
    present_columns = [name for name in columns if name in df.columns]
    detector = HotKeyDetector(df, *([name] for name in present_columns))
    resolved = df
    for name in present_columns:
        name_lookup = names.selected(
            F.col(key).alias(name), F.col("rater_name").alias("_name")
        )
        resolved = lookup(resolved, name_lookup, name, "left", detector)
        resolved = resolved.withColumn(name, F.col("_name")).drop("_name")
    return resolved.select(*map(named, df.columns))


def rater_means(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("rater_id").agg(
        F.avg("score").alias("avg_score"), F.count("*").alias("num_ratings")
    )


def extreme_raters(
    ratings: DataFrame, rater_names: SizedTable, count: int = 5
) -> DataFrame:
    """Return the bottom and top ``count`` raters by mean score."""
    means = checkpoint(join_unique(rater_means(ratings), rater_names, "rater_id"))

    def select_top_n(side: str, sort_key: Column) -> DataFrame:
        labeled = means.withColumns({"side": F.lit(side), "order": sort_key})
        return labeled.orderBy("order", "rater_id").limit(count)

    row_number = F.row_number().over(
        Window.partitionBy("side").orderBy("order", "rater_id")
    )
    return (
        select_top_n("low", F.col("avg_score"))
        .unionByName(select_top_n("high", -F.col("avg_score")))
        .select(
            "side",
            row_number.alias("place"),
            "rater_id",
            "rater_name",
            "avg_score",
            "num_ratings",
        )
    )
