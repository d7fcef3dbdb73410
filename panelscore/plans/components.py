"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.plans.joins import SizedTable, lookup, measure_size
from panelscore.plans.materialize import checkpoint_with_metrics

# Number of Arrow batches a task holds in memory at once (two million edges by default).
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the undirected edge list ``(a, b)``.

    ``component`` is an arbitrary representative node. Pass isolated nodes as self-loops.
    ``edges`` is scanned several times.

    Each iteration merges every node into the lowest-hash node reachable within any single task.
    The edge count never grows, dense graphs contract almost immediately, and each iteration removes
    at least a constant fraction of the nodes, so even a long chain takes O(log n) iterations.
    """
    merges: list[SizedTable] = []
    has_edges = True
    while has_edges:
        merges.append(measure_size(_find_merge_targets(edges, seed=len(merges))))
        edges, metrics = checkpoint_with_metrics(
            _contract_edges(edges, merges[-1]), edges=F.count("*")
        )
        has_edges = metrics["edges"] > 0

    labels = merges.pop()
    for merge in reversed(merges):
        final_targets = labels.selected(
            F.col("node").alias("target"), F.col("target").alias("onward")
        )
        joined = lookup(merge.rows, final_targets, "target", "left")
        labels = measure_size(
            joined.select("node", F.coalesce("onward", "target").alias("target"))
        )
    return labels.rows.withColumnRenamed("target", "component")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    # The UDFs are closures so that executors do not need this package installed.
    def find_roots(node_count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        root = np.arange(node_count)
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return root

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk_batches := list(islice(batches, _BATCHES_PER_CHUNK)):
            chunk = pa.Table.from_batches(chunk_batches)
            endpoints = (
                pa.table({"node": chunk[end], "hash": chunk[f"hash_{end}"]})
                for end in "ab"
            )
            nodes = (
                pa.concat_tables(endpoints)
                .group_by(["node", "hash"])
                .aggregate([])
                .sort_by("hash")
            )
            a, b = (pc.index_in(chunk[end], nodes["node"]).to_numpy() for end in "ab")
            roots = nodes.take(find_roots(nodes.num_rows, a, b))
            candidates = {
                "node": nodes["node"],
                "candidate": roots["node"],
                "hash": roots["hash"],
            }
            yield from pa.table(candidates).to_batches()

    hashes = (F.xxhash64(F.lit(seed), end).alias(f"hash_{end}") for end in "ab")
    node_type = dict(edges.dtypes)["a"]
    return (
        edges.select("a", "b", *hashes)
        .mapInArrow(
            find_local_components,
            f"node {node_type}, candidate {node_type}, hash bigint",
        )
        .groupBy("node")
        .agg(F.min_by("candidate", "hash").alias("target"))
    )


def _contract_edges(edges: DataFrame, targets: SizedTable) -> DataFrame:
    a_targets = targets.selected(
        F.col("node").alias("a"), F.col("target").alias("new_a")
    )
    b_targets = targets.selected(
        F.col("node").alias("b"), F.col("target").alias("new_b")
    )
    return (
        lookup(lookup(edges, a_targets, "a"), b_targets, "b", skewed_like=edges)
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
