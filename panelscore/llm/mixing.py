"""Mix sources to target weights, where a document may belong to several sources.

Documents are aggregated by source set (the ``pattern`` column). A min-cost flow then routes each
source set's words to the quotas of its sources, at a per-word cost that rises as the set is
consumed and repeated, so shared documents are allocated where they avoid the most repetition. Each
allocation is filled with full passes over the source set, plus a seeded sample for the remainder.
The few large documents are sampled first, so that the sampling cutoff falls among small ones.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from panelscore.functions.columns import named
from panelscore.llm.documents import sanitize_text
from panelscore.plans.joins import SizedTable, lookup, measure_size
from panelscore.plans.materialize import store
from panelscore.sources.sinks import create_literal_df

Source = str | None
SourceSet = tuple[Source, ...]

# Number of times the per-word cost increases during each pass over a source set.
_COST_STEPS_PER_PASS = 8

# A document is large if its word count exceeds its source set's total divided by this value.
_LARGE_DOC_DIVISOR = 256

# The sampling cutoff is refined using the first 10, the first 20, and then all 63 hash bits.
_DRAW_BITS = 63
_NARROWING_SHIFTS = (53, 43, 0)

_PLAN_SCHEMA = """
    pattern string, capacity long, passes long, rest long, sizes array<long>, targets array<double>
"""


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a corpus mix.

    Attributes:
        weights: returns the weight of each source, given the sources sorted by code point with
            null last. Omitted sources have zero weight.
        budget: size of the mix, as a multiple of the total corpus size.
        max_passes: maximum number of times a document may be sampled.
        seed: random seed for the sampling order.
        max_patterns: maximum number of distinct source sets, as the flow is solved in one process.
    """

    weights: Callable[[Sequence[Source]], Mapping[Source, float]]
    budget: float = 1.0
    max_passes: int = 2
    seed: int = 0
    max_patterns: int = 200_000


def cycle_weights(*weights: float) -> Callable[[Sequence[Source]], dict[Source, float]]:
    """Return a function that assigns the given weights to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


class CorpusMix:
    """A weighted mix of documents. Sizes are counts of words delimited by ASCII whitespace.

    ``source_column`` holds one source or an array of sources. Null is treated as a regular source,
    and is the only source of a null or empty array. Null text has size 0. Duplicate rows each count
    and are sampled identically. Documents are never split, so a source set misses its allocation by
    at most half a document, including its duplicates. That document is a large one only if it
    exceeds all smaller ones combined. The mix is deterministic for a given input and seed,
    regardless of partitioning. Empty input produces empty output.

    Attributes:
        source_sizes, targets: available and target word counts for each source.
        flows: word count that each source set supplies to each of its sources. If sources overlap
            too much for all targets to be met, as many words as possible are supplied.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: MixConfig,
        id_column: str = "doc_id",
        text: str = "text",
        source_column: str = "source",
    ) -> None:
        self._docs, self._id_column = docs, id_column
        sample_hash = F.xxhash64(F.lit(config.seed), named(id_column), named(text))
        self._place = (
            _source_set_key(docs, source_column).alias("pattern"),
            F.shiftrightunsigned(sample_hash, 64 - _DRAW_BITS).alias("draw"),
        )
        size = F.regexp_count(sanitize_text(text), F.lit(r"[^\x20\x09-\x0D]++")).cast(
            "long"
        )
        self._sized = store(
            docs.select(named(id_column).alias("id"), *self._place, size.alias("size"))
        )

        totals = (
            self._sized.groupBy("pattern").sum("size").take(config.max_patterns + 1)
        )
        if len(totals) > config.max_patterns:
            raise ValueError(
                f"the sources combine in more than {config.max_patterns} ways"
            )
        json_keys = {tuple(json.loads(key)): key for key, _ in sorted(totals)}
        capacities = dict(
            zip(json_keys, (size for _, size in sorted(totals)), strict=True)
        )

        self.source_sizes: Counter[Source] = Counter()
        for source_set, word_count in capacities.items():
            self.source_sizes.update(dict.fromkeys(source_set, word_count))
        self.targets = allocate_budget(
            self.source_sizes, sum(capacities.values()), config
        )
        quotas = {source: round(target) for source, target in self.targets.items()}
        self.flows = solve_min_cost_flow(capacities, quotas, config.max_passes)

        plan_rows = [
            (
                key,
                capacities[source_set],
                *divmod(
                    sum(self.flows[source_set].values()), capacities[source_set] or 1
                ),
                [self.source_sizes[source] for source in source_set],
                [self.targets[source] for source in source_set],
            )
            for source_set, key in json_keys.items()
        ]
        plan = measure_size(
            create_literal_df(docs.sparkSession, plan_rows, _PLAN_SCHEMA)
        )
        self._plan = _with_sampling_cutoffs(
            self._sized, _sample_large_docs(self._sized, plan)
        )

    def allotment(self) -> DataFrame:
        """Return each row's id, ``size``, ``copies``, ``sources``, and source sizes and targets."""
        return lookup(self._sized, self._plan, "pattern").select(
            F.col("id").alias(self._id_column),
            "size",
            _copy_count().alias("copies"),
            F.from_json("pattern", "array<string>").alias("sources"),
            F.col("sizes").alias("source_sizes"),
            "targets",
        )

    def documents(self) -> DataFrame:
        """Return each input row, unchanged, once for every time it is sampled."""
        packed_df = self._docs.select(*self._place, F.struct("*").alias("row"))
        copies = F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
        return (
            lookup(packed_df, self._plan, "pattern")
            .select("row", copies)
            .select("row.*")
        )


def allocate_budget(
    sizes: Mapping[Source, int], corpus_size: int, config: MixConfig
) -> dict[Source, float]:
    """Allocate the budget by weight, redistributing any source's shortfall among the others."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    raw_weights = config.weights(sources)
    if any(weight < 0 for weight in raw_weights.values()):
        raise ValueError("a source cannot have a negative weight")
    weights = {
        source: Fraction(raw_weights[source])
        for source in sources
        if raw_weights.get(source)
    }
    words_left = Fraction(config.budget) * corpus_size
    weight_left = sum(weights.values())
    targets = dict.fromkeys(sources, 0.0)
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        target = min(
            words_left * weights[source] / weight_left,
            config.max_passes * sizes[source],
        )
        words_left = words_left - target
        weight_left = weight_left - weights[source]
        targets[source] = float(target)
    return targets


def solve_min_cost_flow(
    capacities: Mapping[SourceSet, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[SourceSet, Counter[Source]]:
    """Compute a min-cost max flow from source sets to sources using successive shortest paths.

    Each source set has parallel incoming arcs of increasing cost, and all other arcs have zero cost.
    The shortest path therefore starts with the cheapest incoming arc that can reach an unmet quota.
    """
    flows: dict[SourceSet, Counter[Source]] = {
        source_set: Counter() for source_set in capacities
    }
    sets_by_source: dict[Source, list[SourceSet]] = defaultdict(list)
    for source_set in capacities:
        for source in source_set:
            sets_by_source[source].append(source_set)
    unmet_quotas = dict(quotas)

    def augment(start: SourceSet, supply: int) -> int:
        """Push flow to an unmet quota, rerouting existing flow if needed, and return the amount."""
        visited = set(start)
        paths = deque([(start, source, 1)] for source in start)
        while paths:
            path = paths.popleft()
            current = path[-1][1]
            if unmet_quotas[current]:
                residuals = (
                    flows[source_set][source]
                    for source_set, source, sign in path
                    if sign < 0
                )
                pushed = min(supply, unmet_quotas[current], *residuals)
                for source_set, source, sign in path:
                    flows[source_set][source] += sign * pushed
                unmet_quotas[current] -= pushed
                return pushed
            for other in sets_by_source[current]:
                if flows[other][current]:
                    unvisited = [source for source in other if source not in visited]
                    visited.update(unvisited)
                    paths.extend(
                        [*path, (other, current, -1), (other, dst, 1)]
                        for dst in unvisited
                    )
        return 0

    for step in range(1, max_passes * _COST_STEPS_PER_PASS + 1):
        for source_set, capacity in capacities.items():
            supply = capacity * step // _COST_STEPS_PER_PASS - flows[source_set].total()
            while supply and (pushed := augment(source_set, supply)):
                supply -= pushed
    return flows


def _source_set_key(docs: DataFrame, source_column: str) -> Column:
    """Return a row's sorted, distinct sources as a JSON string."""
    if not isinstance(docs.select(named(source_column)).schema[0].dataType, ArrayType):
        return F.to_json(F.array(named(source_column).cast("string")))
    sources = F.array_sort(F.array_distinct(named(source_column).cast("array<string>")))
    return F.when(F.array_size(sources) > 0, F.to_json(sources)).otherwise("[null]")


def _copy_count() -> Column:
    sample_hash = F.col("draw")
    when_large = F.when(
        F.array_contains("bulky", sample_hash), F.array_contains("chosen", sample_hash)
    )
    return F.col("passes") + when_large.otherwise(sample_hash <= F.col("cutoff")).cast(
        "long"
    )


def _is_large_doc() -> Column:
    return F.col("size") * _LARGE_DOC_DIVISOR > F.col("capacity")


def _sample_large_docs(doc_sizes: DataFrame, plan: SizedTable) -> DataFrame:
    """Add the hashes of all large documents (``bulky``) and sampled ones (``chosen``); reduce ``rest``.

    Large documents are sampled in descending size order at their source set's sampling rate, unless
    including or excluding one would leave a remainder that the smaller documents cannot match.
    """

    def make_state(remaining: Column, supply: Column, sampled: Column) -> Column:
        return F.struct(
            remaining.alias("rest"), supply.alias("supply"), sampled.alias("chosen")
        )

    def update_state(acc: Column, document: Column) -> Column:
        size = document["size"]
        sample_hash = document["draw"]
        remaining = acc["rest"]
        supply = acc["supply"] - size
        excess, shortfall = (
            F.greatest(gap, F.lit(0)) for gap in (size - remaining, remaining - supply)
        )
        is_below_rate = sample_hash / 2.0**_DRAW_BITS * F.col("capacity") < F.col(
            "rest"
        )
        is_sampled = F.when(excess == shortfall, is_below_rate).otherwise(
            excess < shortfall
        )
        sampled_state = make_state(
            remaining - size, supply, F.array_append(acc["chosen"], sample_hash)
        )
        return F.when(is_sampled, sampled_state).otherwise(
            make_state(remaining, supply, acc["chosen"])
        )

    group_keys = ("pattern", "capacity", "rest")
    initial_state = make_state(
        F.col("rest"), F.col("capacity"), F.array().cast("array<long>")
    )
    largest_first = F.sort_array(F.collect_list(F.struct("size", "draw")), asc=False)
    samples = (
        lookup(doc_sizes, plan.selected(*group_keys), "pattern")
        .filter(_is_large_doc())
        .groupBy(*group_keys, "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy(*group_keys)
        .agg(largest_first.alias("documents"))
        .select(
            "pattern",
            "documents.draw",
            F.aggregate("documents", initial_state, update_state),
        )
        .toDF("pattern", "bulky", "end")
    )
    updates = {
        "rest": F.least("rest", "end.rest", "end.supply"),
        "chosen": F.col("end.chosen"),
    }
    return (
        lookup(plan.rows, samples, "pattern", "left").withColumns(updates).drop("end")
    )


def _with_sampling_cutoffs(doc_sizes: DataFrame, plan: DataFrame) -> SizedTable:
    """Add the hash cutoff at which each source set's small documents sum closest to its ``rest``.

    This avoids sorting a source set's documents. Each iteration sums sizes by hash-prefix bucket,
    then narrows the search to the bucket that contains the cutoff.
    """
    cutoff_buckets = plan.filter(F.col("rest") > 0).withColumn("cell", F.lit(0))
    preceding_size = F.sum("size").over(
        Window.partitionBy("pattern").orderBy("cell")
    ) - F.col("size")
    prev_shift = _DRAW_BITS
    for shift in _NARROWING_SHIFTS:
        cutoff_buckets = (
            lookup(
                doc_sizes,
                cutoff_buckets.select("pattern", "capacity", "rest", "cell"),
                "pattern",
            )
            .filter(
                ~_is_large_doc() & (F.shiftright("draw", prev_shift) == F.col("cell"))
            )
            .groupBy(
                "pattern", "capacity", "rest", F.shiftright("draw", shift).alias("cell")
            )
            .agg(F.sum("size").alias("size"))
            .withColumn("rest", F.col("rest") - preceding_size)
            .filter(F.col("rest").between(1, F.col("size")))
        )
        prev_shift = shift
    exclude_last = (2 * F.col("rest") < F.col("size")).cast("long")
    cutoffs = cutoff_buckets.select(
        "pattern", (F.col("cell") - exclude_last).alias("cutoff")
    )
    return measure_size(lookup(plan, cutoffs, "pattern", "left").fillna({"cutoff": -1}))
