"""Model rater error as a function of deviation to calibrate the weight tiers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.functions.numbers import round_stable
from panelscore.operators.agreement import with_peer_mean
from panelscore.operators.profiles import PROFILE_KEY
from panelscore.plans.joins import lookup
from panelscore.plans.materialize import checkpoint, checkpoint_with_metrics
from panelscore.plans.sequences import with_running_max


def fit_weight_curve(ratings: DataFrame, deviations: DataFrame) -> DataFrame:
    """Return the observed and fitted mean squared error and a weight for each rater and cohort.

    An error is the difference between a score and its subject's leave-one-out mean. The fit is an
    isotonic regression on deviation, weighted by the number of ratings compared.
    """
    squared_error = F.pow(F.col("score") - F.col("peer_mean"), 2)
    errors = checkpoint(
        with_peer_mean(ratings)
        .filter(F.col("peer_mean").isNotNull())
        .groupBy(*PROFILE_KEY)
        .agg(F.count("*").alias("compared"), F.sum(squared_error).alias("error_sum"))
        .join(deviations.select(*PROFILE_KEY, "deviation"), list(PROFILE_KEY))
    )
    points = errors.groupBy("deviation").agg(F.sum("error_sum"), F.sum("compared"))
    curve, metrics = checkpoint_with_metrics(
        isotonic_fit(points).toDF("deviation", "prediction"),
        smallest=F.min("prediction"),
    )
    min_error = metrics["smallest"] or 0.0
    return lookup(errors, curve, "deviation").select(
        *PROFILE_KEY,
        "deviation",
        "compared",
        round_stable(F.col("error_sum") / F.col("compared")).alias("mean_error"),
        round_stable("prediction").alias("fitted_error"),
        ((1 + min_error) / (1 + F.col("prediction"))).alias("weight"),
    )


def isotonic_fit(points: DataFrame, pools_per_task: int = 1_000_000) -> DataFrame:
    """Fit an isotonic regression and return each ``x`` with its ``fitted`` mean.

    ``points`` holds ``(x, total, weight)`` rows with unique ``x``. The pool adjacent violators
    algorithm (PAVA) can merge in any order, so each task processes its own range of ``x``. Pools are
    repartitioned and merged again until the means are non-decreasing across partition boundaries.
    """

    def pool_violators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools: list[tuple[float, float, int]] = []
        for batch in batches:
            for x, total, weight in zip(*batch.to_pydict().values(), strict=True):
                while pools and pools[-1][1] / pools[-1][2] >= total / weight:
                    x, previous_total, previous_weight = pools.pop()
                    total = total + previous_total
                    weight = weight + previous_weight
                pools.append((x, total, weight))
        if pools:
            yield pa.record_batch(
                [list(column) for column in zip(*pools)], batch.schema
            )

    points, metrics = checkpoint_with_metrics(
        points.toDF("x", "total", "weight"), size=F.count("*")
    )
    pools, num_pools, mean = points, metrics["size"], F.col("total") / F.col("weight")
    for iteration in count():
        num_partitions = (
            1
            if num_pools <= pools_per_task
            else num_pools // pools_per_task + 1 + iteration % 2
        )
        partitioned = pools.repartitionByRange(
            num_partitions, "x"
        ).sortWithinPartitions("x")
        pools = checkpoint(partitioned.mapInArrow(pool_violators, points.schema))
        aggs = (
            F.min("x"),
            F.min(mean).alias("low"),
            F.max(mean).alias("high"),
            F.count("*"),
        )
        partition_stats = pools.groupBy(F.spark_partition_id()).agg(*aggs).collect()
        partition_stats.sort(key=lambda row: row[1])
        num_pools = sum(row[-1] for row in partition_stats)
        if all(left.high <= right.low for left, right in pairwise(partition_stats)):
            break
    pool_means = checkpoint(
        points.select("x").join(pools.select("x", mean.alias("mean")), "x", "left")
    )
    return with_running_max(pool_means, "fitted", "mean", "x").drop("mean")


def curve_to_tiers(curve: DataFrame) -> DataFrame:
    """Convert each step of a fitted curve to a ``cutoff`` and ``weight`` for ``load_tiers``."""
    return curve.groupBy("fitted_error").agg(
        F.max("deviation").alias("cutoff"),
        F.max("weight").alias("weight"),
        F.count("*").alias("profiles"),
    )
