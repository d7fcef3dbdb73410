"""Test budget allocation, min-cost flow and document selection for corpus mixing."""

import itertools
import random
from collections import Counter

import pytest

from panelscore.llm import queries
from panelscore.llm.mixing import (
    CorpusMix,
    MixConfig,
    cycle_weights,
    solve_min_cost_flow,
    allocate_budget,
)
from tests.llm.corpora import documents, make_edge_case_rows, collect_sorted

pytestmark = pytest.mark.together


def test_redistributes_excess_budget_of_small_sources():
    targets = allocate_budget({None: 100, "a": 100, "B": 10}, 210, queries.MIX_CONFIG)
    assert targets == pytest.approx({"B": 20, "a": 295 / 3, None: 590 / 3})
    targets_with_two_capped = allocate_budget(
        {"a": 10, "b": 200, "c": 70}, 280, queries.MIX_CONFIG
    )
    assert targets_with_two_capped == {"a": 20, "b": 260, "c": 140}


@pytest.mark.parametrize("seed", range(25))
def test_finds_max_flow_with_min_cost(seed):
    rng = random.Random(seed)
    patterns = [("a",), ("a", "b"), ("b", "c"), ("c",)]
    rng.shuffle(patterns)
    capacities = {pattern: rng.randint(1, 4) for pattern in patterns}
    quotas = {source: rng.randint(0, 7) for source in "abc"}

    def compute_objective(supply):
        used_words = [
            (word, capacities[pattern])
            for pattern in patterns
            for word in range(1, supply[pattern] + 1)
        ]
        return len(used_words), -sum(
            -(-8 * word // capacity) for word, capacity in used_words
        )

    def is_feasible(supply):
        subsets = [
            set(sources)
            for size in (1, 2, 3)
            for sources in itertools.combinations("abc", size)
        ]
        return all(
            sum(supply[pattern] for pattern in patterns if set(pattern) <= subset)
            <= sum(map(quotas.get, subset))
            for subset in subsets
        )

    candidates = itertools.product(
        *(range(2 * capacities[pattern] + 1) for pattern in patterns)
    )
    optimum = max(
        map(
            compute_objective,
            filter(
                is_feasible, (dict(zip(patterns, amounts)) for amounts in candidates)
            ),
        )
    )
    flows = solve_min_cost_flow(capacities, quotas, max_passes=2)
    assert (
        compute_objective({pattern: flow.total() for pattern, flow in flows.items()})
        == optimum
    )
    assert sum(flows.values(), Counter()) <= Counter(quotas)


def test_assigns_shared_documents_to_avoid_upsampling(spark):
    memberships = [["a"]] * 60 + [["b", "a", "a"]] * 30 + [["b"]] * 30
    rows = [
        (doc_id, "one two", doc_sources)
        for doc_id, doc_sources in enumerate(memberships)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source array<string>")
    mix = CorpusMix(docs, MixConfig(lambda sources: {"a": 1, "b": 1}))
    assert +mix.flows["a", "b"] == {"b": 60}
    assert {row.copies for row in mix.allotment().collect()} == {1}


def test_handles_edge_cases_and_is_deterministic_after_repartition(session):
    rows = make_edge_case_rows() + [
        (doc_id, "w " * doc_id, None, 'a"\n') for doc_id in range(60)
    ]
    docs = documents(session, rows)
    mix = CorpusMix(docs, MixConfig(cycle_weights(1, 50, 50), budget=0.6))
    allocations = mix.allotment().collect()
    sizes = [len((row[1] or "").encode().split()) for row in rows]
    assert sorted(row.size for row in allocations) == sorted(sizes)
    sampled_words = sum(
        row.size * row.copies for row in allocations if row.sources == ['a"\n']
    )
    assert abs(sampled_words - mix.targets['a"\n']) <= 30
    rerun_df = CorpusMix(
        docs.repartition(5), MixConfig(cycle_weights(1, 50, 50), budget=0.6)
    ).documents()
    assert rerun_df.dtypes == docs.dtypes
    copies = Counter(row.doc_id for row in allocations for _ in range(row.copies))
    assert Counter(row[0] for row in collect_sorted(rerun_df)) == copies


def test_meets_source_targets_with_skewed_document_sizes(spark):
    sizes = [3000, 2500, 2000] + [20] * 200
    rows = [
        (doc_id, "w " * size, None, source)
        for source in "abcdefgh"
        for doc_id, size in enumerate(sizes)
    ]
    config = MixConfig(cycle_weights(*range(1, 9)), budget=0.5)
    mix = CorpusMix(documents(spark, rows), config)
    sampled_words = Counter()
    for row in mix.allotment().collect():
        sampled_words[row.sources[0]] += row.size * row.copies
    assert sampled_words == pytest.approx(mix.targets, abs=10.5)


@pytest.mark.parametrize(
    ("budget", "copies"), [(0.3, [0, 1]), (0.7, [1, 0]), (1.1, [1, 2])]
)
def test_rounds_copies_of_dominant_document_to_nearest_integer(spark, budget, copies):
    docs = documents(spark, [(1, "w " * 900), (2, "w " * 100)])
    allocation_df = CorpusMix(docs, MixConfig(cycle_weights(1), budget)).allotment()
    assert [row.copies for row in sorted(allocation_df.collect())] == copies


def test_handles_empty_input_and_null_text(spark):
    assert CorpusMix(documents(spark, []), queries.MIX_CONFIG).allotment().count() == 0
    null_text_mix = CorpusMix(documents(spark, [(1, None)]), queries.MIX_CONFIG)
    assert collect_sorted(null_text_mix.allotment()) == [(1, 0, 0, [None], [0], [0.0])]


def test_meets_source_targets_on_sample_corpus(spark, sample):
    docs = queries.read_table(spark, sample.folder, "documents")
    mix = queries.source_mix(spark, sample.folder).join(docs, "doc_id").toPandas()
    assert len(mix) == docs.count() and (mix["taken"] <= 2 * mix["size"]).all()
    assert mix.groupby("source")["target"].first().sum() == pytest.approx(
        1.5 * mix["size"].sum()
    )
    for _, group in mix.groupby("source"):
        assert (group["source_size"] == group["size"].sum()).all()
        assert (
            abs(group["taken"].sum() - group["target"].iloc[0])
            <= group["size"].max() / 2 + 1
        )
        assert group["taken"].sum() == pytest.approx(group["target"].iloc[0], rel=0.01)
