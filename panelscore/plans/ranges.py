"""Cover a column's values with a few literal ranges that can be pushed down to a scan."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 12


def find_covering_ranges(
    df: DataFrame, value: Column, max_ranges: int = 24
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` ranges covering all integer values, split at the widest gaps."""
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return []
    bucket = F.shiftright(
        value, max((max_value - min_value).bit_length() - _BUCKET_BITS, 0)
    )
    buckets = sorted(
        row[1:] for row in df.groupBy(bucket).agg(F.min(value), F.max(value)).collect()
    )
    widest_gap_indices = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    boundaries = [0, *sorted(widest_gap_indices[: max_ranges - 1]), len(buckets)]
    return [
        (buckets[start][0], buckets[end - 1][1]) for start, end in pairwise(boundaries)
    ]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def within(value: Column, ranges: Iterable[tuple]) -> Column:
    return any_of(value.between(lower, upper) for lower, upper in ranges)
