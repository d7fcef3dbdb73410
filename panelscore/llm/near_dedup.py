"""Near-duplicate detection using MinHash and an LSH forest (Bawa, Condie and Ganesan, 2005).

1. Documents with identical shingle sets collapse into one node. Each tree sorts the nodes by a label
   of min-hashes. Nodes that share the first ``depth`` min-hashes form a region (an LSH bucket).
2. Neighbours in sort order become candidate pairs. A sparse region needs no extra depth, so all of
   its nodes are paired. In a dense region, each node is paired only with the neighbour that shares
   its longest prefix, and with the most central node.
3. Candidates are verified on their full shingle sets, and the edges form connected components.
4. The extra depth must not lose an edge, so a dense region that still spans several components is
   compared exhaustively, in tiles of bounded size, skipping pairs within its largest component.

Any two similar documents that share a region therefore end up connected, however dense it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.llm.batches import split_batches, map_values, run_offsets
from panelscore.llm.documents import document_key, select_kept_rows, sanitize_text
from panelscore.llm.shingles import (
    combine_hashes,
    compute_minhashes,
    compute_shingle_sets,
    find_spanning_edges,
)
from panelscore.plans.components import connected_components
from panelscore.plans.joins import (
    SizedTable,
    lookup,
    measure_size,
    measure_size_with_metrics,
    mark_non_broadcastable,
)
from panelscore.plans.materialize import checkpoint, store

# Number of min-hashes in a label after the region prefix. Only one byte of each is kept.
_DEEPER_LEVELS = 7
# Shingles per slot in a block. Each document takes at least one slot, and longer ones take more.
_SHINGLES_PER_PLACE = 1024
_LINKS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold and LSH forest settings for near-duplicate detection.

    Attributes:
        percent: minimum Jaccard similarity of a near-duplicate pair, as a percentage.
        shingle_words: number of words per shingle.
        depth: number of leading min-hashes shared by the nodes of a region.
        miss_rate: probability that a pair exactly at the threshold shares no region in any tree.
            Determines the number of trees. More similar pairs are missed far less often.
        sparse_nodes: maximum number of nodes in a sparse region. Larger regions are dense.
        block_nodes: approximate number of documents in each of a tile's two blocks.
    """

    percent: int = 80
    shingle_words: int = 5
    depth: int = 5
    miss_rate: float = 1e-6
    sparse_nodes: int = 4
    block_nodes: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")

    @property
    def trees(self) -> int:
        tree_miss_rate = max(1 - (self.percent / 100) ** self.depth, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(tree_miss_rate))


def find_near_duplicates(
    docs: DataFrame,
    forest: LshForestConfig = LshForestConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group documents into connected components by full-text similarity.

    Returns one row per input row, with its id, ``n_shingles``, ``component_id`` (the smallest id in
    its component, nulls last) and ``kept``. Text that is null or has no words matches nothing. Rows
    with the same id and text get the same result. If different texts share the smallest id, only
    one is kept. Other columns are ignored, and empty input produces empty output.
    """
    return _flag_duplicates(docs, forest, id_column, text).select(
        F.col("document.id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForestConfig = LshForestConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``find_near_duplicates``."""
    return select_kept_rows(
        docs,
        document_key(id_column, text),
        _flag_duplicates(docs, forest, id_column, text),
    )


def _flag_duplicates(
    docs: DataFrame, forest: LshForestConfig, id_column: str, text: str
) -> DataFrame:
    keyed_docs = docs.select(document_key(id_column, text), sanitize_text(text)).toDF(
        "document", "text"
    )
    sketches = _with_node_ids(_compute_sketches(keyed_docs, forest))
    nodes = sketches.filter((F.col("node") == F.col("row")) & (F.col("size") > 0))
    neighbours = store(_find_sorted_neighbours(nodes, forest))
    dense_members = neighbours.filter(F.col("region").isNotNull())

    candidate_nodes = neighbours.select(
        F.explode(F.array("node", "neighbour")).alias("node")
    ).distinct()
    candidate_keys = lookup(
        nodes.select("node", "document"), candidate_nodes, "node", "semi"
    )
    texts = store(
        lookup(keyed_docs, candidate_keys, "document")
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    edges = _confirmed(_build_candidate_cells(neighbours, dense_members), texts, forest)
    components = _compute_components(edges)
    members = _with_components(
        dense_members.select("region", "node", "size"), components
    )
    if (tiles := _build_comparison_tiles(members, texts, forest)) is not None:
        components = _compute_components(
            edges.unionByName(_confirmed(tiles, texts, forest))
        )

    clustered_docs = checkpoint(
        _with_components(sketches.select("document", "size", "node"), components)
    )
    canonical_docs = (
        clustered_docs.groupBy("component")
        .agg(F.min("document").alias("keeper"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    canonical_key = F.coalesce("keeper", "document")
    return lookup(clustered_docs, canonical_docs, "component", "left").select(
        "document",
        F.col("size").alias("n_shingles"),
        canonical_key["id"].alias("component_id"),
        (F.col("document") == canonical_key).alias("kept"),
    )


def _compute_sketches(keyed_docs: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Assign row ids and compute each shingle set's ``size``, ``fingerprint`` and tree labels.

    A label is a ``region`` prefix and a ``path`` suffix. The path reuses the next trees' min-hashes.
    """

    def sketch_batch(texts: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(texts, forest.shingle_words)
        signatures = compute_minhashes(
            shingle_sets, forest.trees * forest.depth, forest.seed
        ).astype(np.uint64)
        levels = [
            np.roll(signatures, -level, axis=1)[:, :: forest.depth]
            for level in range(forest.depth + _DEEPER_LEVELS)
        ]
        regions = combine_hashes(
            [np.arange(forest.trees, dtype=np.uint64), *levels[: forest.depth]]
        )
        paths = np.zeros_like(regions)
        for level in levels[forest.depth :]:
            paths = paths << np.uint64(8) | combine_hashes([level]) >> np.uint64(56)
        labels = (
            pa.FixedSizeListArray.from_arrays(part.ravel().view(np.int64), forest.trees)
            for part in (regions, paths)
        )
        return [
            [len(s) for s in shingle_sets],
            [xxhash.xxh3_128_digest(s) for s in shingle_sets],
            *labels,
        ]

    schema = "size long, fingerprint binary, region array<long>, path array<long>"
    sketches = map_values(
        keyed_docs, F.col("text"), sketch_batch, schema, keep=["document"]
    )
    # Materialize the row ids before they are used, so that a task retry cannot reassign them.
    return store(sketches.withColumn("row", F.monotonically_increasing_id()))


def _with_node_ids(sketches: DataFrame) -> DataFrame:
    """Add ``node``: the smallest row id with the same shingle set. Empty sets keep their own id."""
    duplicate_sets = (
        sketches.filter(F.col("size") > 0)
        .groupBy("fingerprint")
        .agg(F.min("row").alias("node"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    joined = lookup(sketches, duplicate_sets.drop("rows"), "fingerprint", "left")
    return joined.withColumn("node", F.coalesce("node", "row"))


def _find_sorted_neighbours(nodes: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Scan the sorted labels and return ``(node, neighbour)`` pairs.

    A node gets one row per dense region, which also holds the ``region`` and the prefix ``depth``
    shared with the neighbour. Labels are range-partitioned so that no region overloads a task. A
    region that may be split across a partition or batch boundary is treated as dense.
    """

    def scan_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, size, region, path = (column.to_numpy() for column in batch.columns)
            counts = np.diff(run_offsets(region))
            region_size = np.repeat(counts, counts)
            is_dense = (
                (region_size > forest.sparse_nodes)
                | (region == region[0])
                | (region == region[-1])
            )

            path_xor = path[1:] ^ path[:-1]
            extra_depth = sum(
                path_xor >> (8 * level) == 0 for level in range(_DEEPER_LEVELS)
            )
            prefix_len = np.pad(
                np.where(region[1:] == region[:-1], forest.depth + extra_depth, 0), 1
            )
            depth = np.maximum(prefix_len[:-1], prefix_len[1:])
            direction = np.where(prefix_len[1:] > prefix_len[:-1], 1, -1) * (depth > 0)

            pairs = [(np.flatnonzero(is_dense), direction[is_dense])]
            for offset in range(1, forest.sparse_nodes):
                is_sparse_pair = (region[offset:] == region[:-offset]) & ~is_dense[
                    offset:
                ]
                pairs.append((np.flatnonzero(is_sparse_pair), offset))
            node_idx = np.concatenate([indices for indices, _ in pairs])
            neighbour_idx = np.concatenate(
                [indices + offset for indices, offset in pairs]
            )
            yield pa.record_batch(
                {
                    "node": node[node_idx],
                    "neighbour": node[neighbour_idx],
                    "size": size[node_idx],
                    "region": pa.array(region[node_idx], mask=~is_dense[node_idx]),
                    "depth": depth[node_idx],
                }
            )

    schema = "node long, neighbour long, size long, region long, depth long"
    return (
        nodes.select("node", "size", F.inline(F.arrays_zip("region", "path")))
        .repartitionByRange("region", "path", "node")
        .sortWithinPartitions("region", "path", "node")
        .mapInArrow(scan_labels, schema)
    )


def _build_candidate_cells(
    neighbours: DataFrame, dense_members: DataFrame
) -> DataFrame:
    """Build one comparison group (``cell``) per candidate pair.

    The original text of a cluster of copies falls in the cluster's largest region in every tree.
    Pairing with that node connects most of the cluster with one comparison per copy.
    """
    region_sizes = dense_members.groupBy("region").agg(F.count("*").alias("crowd"))
    centrality = F.sum("crowd").over(Window.partitionBy("node")).alias("centrality")
    centres = (
        lookup(dense_members, region_sizes, "region")
        .select("region", F.struct(centrality, "node").alias("centre"))
        .groupBy("region")
        .agg(F.max("centre").alias("centre"))
    )
    best_candidates = F.array(F.max_by("neighbour", "depth"), F.max("centre")["node"])
    dense_pairs = (
        lookup(dense_members, centres, "region")
        .groupBy("node")
        .agg(best_candidates.alias("closest"))
        .select("node", F.explode("closest").alias("neighbour"))
    )
    return (
        neighbours.filter(F.col("region").isNull())
        .select("node", "neighbour")
        .unionByName(dense_pairs)
        .filter(F.col("node") != F.col("neighbour"))
        .select(F.sort_array(F.array("node", "neighbour")).alias("cell"))
        .distinct()
        .select("cell", F.explode("cell").alias("node"), F.lit(True).alias("is_probe"))
    )


def _confirmed(
    cells: DataFrame, texts: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Compare each cell's probes with all of its nodes and return the verified edges ``(a, b)``."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def iter_members() -> Iterator[tuple]:
            for chunk in split_batches(batches, "text"):
                columns = (
                    chunk[name].to_pylist() for name in ("cell", "node", "is_probe")
                )
                yield from zip(
                    *columns, compute_shingle_sets(chunk["text"], forest.shingle_words)
                )

        def iter_edges() -> Iterator[tuple[int, int]]:
            for _, cell in groupby(iter_members(), key=itemgetter(0)):
                _, nodes, is_probe, shingle_sets = zip(*cell)
                for a, b in find_spanning_edges(
                    shingle_sets, np.array(is_probe), forest.percent
                ):
                    yield nodes[a], nodes[b]

        edges = iter_edges()
        while edge_batch := list(islice(edges, 10_000)):
            yield pa.record_batch(
                [pa.array(endpoints) for endpoints in zip(*edge_batch)],
                names=["a", "b"],
            )

    return checkpoint(
        lookup(checkpoint(cells), mark_non_broadcastable(texts), "node")
        .repartition("cell")
        .sortWithinPartitions("cell", "node")
        .mapInArrow(verify_candidates, "a long, b long")
    )


def _compute_components(edges: DataFrame) -> SizedTable:
    # Larger partitions contract more of the graph in each pass.
    num_partitions = edges.count() // _LINKS_PER_TASK + 1
    return measure_size(connected_components(edges.coalesce(num_partitions)))


def _with_components(rows: DataFrame, components: SizedTable) -> DataFrame:
    joined = lookup(rows, components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _build_comparison_tiles(
    members: DataFrame, texts: DataFrame, forest: LshForestConfig
) -> DataFrame | None:
    """Build cells covering every same-region pair of nodes that could still merge two components.

    A region's nodes are hashed into blocks, with the largest component's blocks last. Every other
    block forms a tile with itself and with each later block.
    """
    regions, metrics = _find_unresolved_regions(members, forest)
    if metrics["most_blocks"] > 1:
        large_regions = regions.filtered(F.col("blocks") > 1)
        pruned = _prune_candidates(
            lookup(members, large_regions, "region", "semi"), texts, forest
        )
        members = checkpoint(
            lookup(members, large_regions, "region", "anti").unionByName(pruned)
        )
        regions, metrics = _find_unresolved_regions(members, forest)
    if not metrics["most_blocks"]:
        return None

    blocks = F.col("blocks")
    probe_blocks = F.col("probe_blocks")
    is_probe = F.col("component") != F.col("largest")
    node_hash = F.xxhash64("node")
    block = F.when(is_probe | (blocks == 1), F.pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(node_hash, blocks - probe_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_probe, blocks).otherwise(probe_blocks) - 1
    )
    tile = F.array("region", F.least("block", "other"), F.greatest("block", "other"))
    return (
        lookup(members, regions, "region")
        .select("*", block.alias("block"), F.explode(paired_blocks).alias("other"))
        .select(tile, "node", is_probe & (F.col("block") <= F.col("other")))
        .toDF("cell", "node", "is_probe")
    )


def _find_unresolved_regions(
    members: DataFrame, forest: LshForestConfig
) -> tuple[SizedTable, dict]:
    """Find multi-component regions, with the ``largest`` component and block counts of each."""
    slots = F.greatest(F.col("size") / _SHINGLES_PER_PLACE, F.lit(1))
    total_load = F.sum("load")
    max_load = F.max("load")
    probe_blocks = F.ceil(total_load - max_load)
    regions = (
        members.groupBy("region", "component")
        .agg((F.sum(slots) / forest.block_nodes).alias("load"))
        .groupBy("region")
        .agg(
            F.count("*").alias("components"),
            F.max_by("component", "load").alias("largest"),
            probe_blocks.alias("probe_blocks"),
            F.when(total_load > 1, probe_blocks + F.ceil(max_load))
            .otherwise(1)
            .alias("blocks"),
        )
        .filter(F.col("components") > 1)
    )
    return measure_size_with_metrics(
        regions, most_blocks=F.coalesce(F.max("blocks"), F.lit(0))
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Prune comparisons in large regions using shingle-count bounds, without losing any edges.

    Shingles unique to a node cannot be in any intersection, which bounds the size of its matches.
    A node with too many of them cannot match at all. A *weak* node can only match a smaller node,
    so two weak nodes never match. Weak nodes move to a separate region as a single component, and
    only the nodes small enough to match them are copied there.
    """
    members = checkpoint(members)
    member_texts = lookup(texts, members.select("node").distinct(), "node", "semi")
    size, percent = F.col("size"), forest.percent
    max_overlap = size - F.zeroifnull("unshared")
    candidates = checkpoint(
        lookup(members, _count_unique_shingles(member_texts, forest), "node", "left")
        .filter(100 * max_overlap >= percent * size)
        .select(
            *members.columns,
            (max_overlap * (100 + percent) / percent - size).alias("reach"),
        )
    )
    strong = candidates.filter(F.col("reach") >= size)
    weak = candidates.filter(F.col("reach") < size)
    size_limits = weak.groupBy("region").agg(F.max("reach").alias("limit"))
    within_limit = (
        lookup(strong, size_limits, "region")
        .filter(size <= F.col("limit"))
        .drop("limit")
    )
    reassigned = weak.withColumn("component", F.lit(-1)).unionByName(within_limit)
    return strong.unionByName(
        reassigned.withColumn("region", F.xxhash64("region"))
    ).drop("reach")


def _count_unique_shingles(texts: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Count the shingles of each node that occur in no other node."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            shingle_sets = compute_shingle_sets(chunk["text"], forest.shingle_words)
            node = np.repeat(chunk["node"].to_numpy(), [len(s) for s in shingle_sets])
            shingle, first_idx, counts = np.unique(
                np.concatenate(shingle_sets).view(np.int64),
                return_index=True,
                return_counts=True,
            )
            yield pa.record_batch(
                {"shingle": shingle, "node": node[first_idx], "holders": counts}
            )

    return (
        texts.mapInArrow(count_shingles, "shingle long, node long, holders long")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
