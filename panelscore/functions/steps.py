"""Step functions that bucket values by sorted bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelscore.config import Tiers
from panelscore.functions.columns import column

# Up to this many bounds, a code-generated linear search is faster than a binary search.
_MAX_LINEAR_SEARCH_BOUNDS = 32


def constant_array(values: Sequence[float], element_type: str = "double") -> Column:
    """Build a numeric array from a single literal, regardless of its length."""
    items = F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    return items.cast(f"array<{element_type}>")


def search_sorted(
    bounds: Column, length: int, value: Column, inclusive: bool = False
) -> Column:
    """Binary search an ascending array to count elements ``< value`` (``<=`` if inclusive)."""

    def search_step(index: Column, stride: Column) -> Column:
        bound = F.get(bounds, index + stride - 1)
        should_advance = bound <= value if inclusive else bound < value
        return F.when(should_advance, index + stride).otherwise(index)

    strides = [2**power for power in reversed(range(length.bit_length()))]
    return F.aggregate(constant_array(strides, "int"), F.lit(0), search_step)


def count_below(
    bounds: Sequence[float], value: Column | str, element_type: str = "double"
) -> Column:
    """Count the bounds less than ``value``, or return 0 for null. Bounds must be ascending."""
    value = column(value)
    if not 0 < len(bounds) <= _MAX_LINEAR_SEARCH_BOUNDS:
        return search_sorted(constant_array(bounds, element_type), len(bounds), value)
    case_expr = F.when(value > bounds[-1], len(bounds))
    for count in reversed(range(1, len(bounds))):
        case_expr = case_expr.when(value > bounds[count - 1], count)
    return case_expr.otherwise(0)


def tier_weight_units(deviation: Column | str, tiers: Tiers) -> Column:
    """Look up the tier weight for a deviation, in fixed-point integer units."""
    return F.get(
        constant_array(tiers.units, "bigint"),
        count_below(tiers.cutoffs[:-1], deviation),
    )
