"""Partitioned rating graph for models that alternate between rater and subject updates.

The layout follows blocked alternating least squares. Ratings are packed once into cached tiles
partitioned by subject, so subject aggregation is local to a tile. Each task processes a stack of
tiles, unpacking one at a time. Raters are hash-partitioned into blocks. In each sweep a stack sends
every block one vector of partial sums for its raters and receives one vector of updated values, so
shuffle volume scales with the number of stacks rather than tiles. A bitmask identifies the raters
in each vector. Vectors are compressed for the shuffle. Ratings are shuffled in packed batches for
rater indexing and tiling, using the same steps at any input size.

The task functions are closures, so this package does not need to be installed on executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, cycle
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.config import SCORE_LEVELS
from panelscore.plans.joins import SizedTable, join_unique, measure_size
from panelscore.plans.materialize import CODEC, checkpoint, checkpoint_with_metrics
from panelscore.plans.parcels import (
    PACKED_SCHEMA,
    PARTITION_COLUMN,
    PartitionLabels,
    pack_rows,
    make_packer,
    make_unpacker,
    make_vector_codec,
)
from panelscore.plans.skew import SHARD_COLUMN, HotKeyDetector, get_max_task_rows
from panelscore.sources.sinks import create_literal_df

# A rating in a tile is only three numbers, so a task can hold more ratings than ordinary rows.
_RATINGS_PER_ROW = 5
# Apart from the current tile, a task holds only packed ratings and a few numbers per node.
_TILES_PER_STACK = 6
_BLOCKS_PER_STACK = 4
_SAMPLED_PER_TILE = 200
# ``monotonically_increasing_id`` stores the row offset within a partition in this many low bits.
_PLACE_BITS = 33

_TILE_SCHEMA = "stack long, tile long, subjects binary, ratings binary"
_SUMS_SCHEMA = "stack long, block long, mask binary, sums binary, totals array<double>"
_REPLY_SCHEMA = "stack long, block long, values binary"
_BLOCK_SCHEMA = (
    "block long, stacks array<long>, masks array<binary>, values binary, memo binary, "
    "totals array<double>, change double"
)


@dataclass(frozen=True)
class SweepSpec:
    """Vectorized update functions for one pass from raters to subjects and back.

    Attributes:
        to_subject: Maps per-rating rater values and scores to the terms to sum by subject. The
            values are passed as an iterator of vectors, which is empty in the first sweep.
        solve_subjects: Computes subject values from those sums and the rating counts.
        to_rater: Like ``to_subject``, but from subjects to raters. Returns ``width`` terms.
        solve_raters: Maps those sums and the solver state to ``width`` new values, the next state
            and a convergence metric. The initial state holds the rating counts.
    """

    to_subject: Callable
    solve_subjects: Callable
    to_rater: Callable
    solve_raters: Callable
    width: int = 1


@dataclass(frozen=True)
class SweepResult:
    """The rater blocks after a sweep, their maximum change, and the mean subject values."""

    blocks: DataFrame
    change: float
    subject_means: Sequence[float]


@dataclass(frozen=True)
class RatingGraph:
    """Ratings as edges from nodes to subjects, where a node is a rater or a (rater, score) pair.

    Attributes:
        packed: Packed ratings with one row per tile, cached in one partition per stack.
        raters: Mapping from ``rater`` index to ``rater_id``.
        split: Hot subjects too large for one tile, whose ratings are salted across all tiles.
    """

    packed: DataFrame
    raters: SizedTable
    stacks: int
    nodes_per_rater: int
    split: Sequence[int]

    @property
    def ratings(self) -> DataFrame:
        """The unpacked ratings, as rows of ``(tile, node, subject_id, score)``."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in (row for batch in batches for row in batch.to_pylist()):
                table = feather.read_table(pa.BufferReader(tile["ratings"]))
                deltas, subject_idx, scores = (
                    column.to_numpy() for column in table.columns
                )
                subjects = np.frombuffer(tile["subjects"], np.int64)[subject_idx]
                columns = [
                    np.full(len(table), tile["tile"]),
                    deltas.cumsum(),
                    subjects,
                    scores,
                ]
                yield pa.record_batch(columns, ["tile", "node", "subject_id", "score"])

        return self.packed.mapInArrow(
            unpack, "tile long, node long, subject_id long, score double"
        )

    def sweep(self, spec: SweepSpec, previous: SweepResult | None) -> SweepResult:
        """Solve subject values from the ``previous`` rater values, then update the raters."""
        solve_stack = self._stack_solver(spec, previous)
        to_rater = spec.to_rater
        solve_raters = spec.solve_raters
        width = spec.width
        is_first = previous is None
        nodes_per_rater = self.nodes_per_rater
        compress, decompress = make_vector_codec()

        def compute_partial_sums(packed: pa.Table, messages: pa.Table) -> pa.Table:
            nodes, tiles = solve_stack(packed, messages)
            starts = np.flatnonzero(np.diff(nodes >> _PLACE_BITS, prepend=-1))
            blocks = nodes[starts] >> _PLACE_BITS
            sums = np.zeros((len(nodes), width + is_first))
            totals = np.zeros((len(blocks), 1 + width))
            for tile in tiles:
                terms = to_rater(
                    (value[tile.subject_at] for value in tile.values), tile.scores
                )
                for i, term in enumerate(chain(terms, [None] if is_first else [])):
                    sums[:, i] += np.bincount(tile.node_at, term, len(nodes))
                weights = tile.counts / tile.all_counts
                totals[0] += [
                    weights.sum(),
                    *(tile.values[:width] * weights).sum(axis=1),
                ]
            offsets = (part % 2**_PLACE_BITS for part in np.split(nodes, starts[1:]))
            return pa.table(
                {
                    "stack": np.full(len(blocks), packed["stack"][0].as_py()),
                    "block": blocks,
                    "mask": [
                        np.packbits(np.bincount(idx)).tobytes() for idx in offsets
                    ],
                    "sums": [compress(part) for part in np.split(sums, starts[1:])],
                    "totals": totals.tolist(),
                }
            )

        def update_block(partials: pa.Table, states: pa.Table) -> pa.Table:
            partials = partials.sort_by("stack").to_pydict()
            masks = (
                np.unpackbits(np.frombuffer(mask, np.uint8))
                for mask in partials["mask"]
            )
            offsets = list(map(np.flatnonzero, masks))
            size = (
                max(idx[-1] for idx in offsets) // nodes_per_rater + 1
            ) * nodes_per_rater
            sums = np.zeros((size, width + is_first))
            for idx, part in zip(offsets, partials["sums"], strict=True):
                sums[idx] += decompress(part).reshape(len(idx), -1)
            state = (
                sums[:, width:] if is_first else decompress(states["memo"][0].as_py())
            )
            values, state, change = solve_raters(
                sums.T[:width], state.reshape(size, -1).T
            )
            return pa.table(
                {
                    "block": partials["block"][:1],
                    "stacks": [partials["stack"]],
                    "masks": [partials["mask"]],
                    "values": [compress(np.transpose(values))],
                    "memo": [compress(np.transpose(state))],
                    "totals": [np.sum(partials["totals"], axis=0).tolist()],
                    "change": [float(change)],
                }
            )

        spark = self.packed.sparkSession
        previous_blocks = (
            create_literal_df(spark, [], _BLOCK_SCHEMA) if is_first else previous.blocks
        )
        partials = self._in_tiles(
            compute_partial_sums, _SUMS_SCHEMA, width, previous
        ).groupBy("block")
        states = previous_blocks.select("block", "memo").groupBy("block")
        totals = {f"total_{i}": F.sum(F.col("totals")[i]) for i in range(1 + width)}
        blocks, metrics = checkpoint_with_metrics(
            partials.cogroup(states).applyInArrow(update_block, _BLOCK_SCHEMA),
            change=F.max("change"),
            **totals,
        )
        num_subjects, *sums = (metrics[name] or 0.0 for name in totals)
        return SweepResult(
            blocks,
            metrics["change"] or 0.0,
            [total / (num_subjects or 1) for total in sums],
        )

    def subjects(
        self, spec: SweepSpec, previous: SweepResult | None, *names: str
    ) -> DataFrame:
        """Return each subject's ``num_ratings``, ``lowest`` and ``highest`` score, and values."""
        solve_stack = self._stack_solver(spec, previous)

        def summarize_stack(packed: pa.Table, messages: pa.Table) -> pa.Table:
            _, tiles = solve_stack(packed, messages)
            return pa.concat_tables(map(summarize_tile, tiles))

        def summarize_tile(tile: SimpleNamespace) -> pa.Table:
            scores = tile.scores[np.argsort(tile.subject_at, kind="stable")]
            starts = np.cumsum(tile.counts) - tile.counts
            extremes = (
                ufunc.reduceat(scores, starts) for ufunc in (np.minimum, np.maximum)
            )
            columns = [tile.subjects, tile.counts, *extremes, *tile.values]
            return pa.table(
                columns, ["subject_id", "num_ratings", "lowest", "highest", *names]
            )

        value_fields = ", ".join(
            f"{name} double" for name in ("lowest", "highest", *names)
        )
        schema = f"subject_id long, num_ratings long, {value_fields}"
        stats = checkpoint(
            self._in_tiles(summarize_stack, schema, spec.width, previous)
        )
        if not self.split:
            return stats
        is_split = F.col("subject_id").isin(*self.split)
        aggs = (F.sum("num_ratings"), F.min("lowest"), *map(F.max, ("highest", *names)))
        return stats.filter(~is_split).union(
            stats.filter(is_split).groupBy("subject_id").agg(*aggs)
        )

    def memos(self, result: SweepResult, *names: str) -> DataFrame:
        """Return the full solver state for each ``rater_id``. Requires one node per rater."""
        _, decompress = make_vector_codec()

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (row for batch in batches for row in batch.to_pylist()):
                state = decompress(block["memo"]).reshape(-1, len(names))
                rater_idx = (block["block"] << _PLACE_BITS) + np.arange(len(state))
                yield pa.record_batch([rater_idx, *state.T], ["rater", *names])

        schema = ", ".join(["rater long", *(f"{name} double" for name in names)])
        states = result.blocks.select("block", "memo").mapInArrow(unpack, schema)
        return join_unique(states, self.raters, "rater").drop("rater")

    def _in_tiles(
        self, func: Callable, schema: str, width: int, previous: SweepResult | None
    ) -> DataFrame:
        """Apply ``func`` to each stack's packed tiles and rater values."""
        compress, decompress = make_vector_codec()

        def scatter_values(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (row for batch in batches for row in batch.to_pylist()):
                values = decompress(block["values"]).reshape(-1, width)
                masks = (
                    np.unpackbits(np.frombuffer(mask, np.uint8))
                    for mask in block["masks"]
                )
                parts = [compress(values[np.flatnonzero(mask)]) for mask in masks]
                columns = [block["stacks"], [block["block"]] * len(parts), parts]
                yield pa.record_batch(columns, ["stack", "block", "values"])

        if previous is None:
            messages = create_literal_df(self.packed.sparkSession, [], _REPLY_SCHEMA)
        else:
            messages = previous.blocks.drop("memo").mapInArrow(
                scatter_values, _REPLY_SCHEMA
            )
        messages = messages.repartition(self.stacks, "stack").groupBy("stack")
        return self.packed.groupBy("stack").cogroup(messages).applyInArrow(func, schema)

    def _stack_solver(self, spec: SweepSpec, previous: SweepResult | None) -> Callable:
        """Build a function that returns a stack's nodes and an iterator over its solved tiles.

        Subjects split across tiles are aggregated first, in a separate pass.
        """
        to_subject = spec.to_subject
        solve_subjects = spec.solve_subjects
        hot_subjects = self.split
        _, decompress = make_vector_codec()

        def read_column(ratings: pa.BinaryScalar, name: str) -> np.ndarray:
            return feather.read_table(pa.BufferReader(ratings.as_buffer()), [name])[
                0
            ].to_numpy()

        def unpack(packed: pa.Table, messages: pa.Table) -> tuple[np.ndarray, Iterator]:
            nodes = np.empty(0, np.int64)
            for ratings in packed["ratings"]:
                nodes = np.concatenate(
                    [nodes, read_column(ratings, "node_step").cumsum()]
                )
                nodes.sort(kind="stable")
                nodes = nodes[np.append(True, nodes[1:] != nodes[:-1])]
            received = map(decompress, messages.sort_by("block")["values"].to_pylist())
            values = np.concatenate([[], *received]).reshape(len(nodes), -1).T
            tiles = zip(packed["subjects"], packed["ratings"], strict=True)
            return nodes, (aggregate_tile(*tile, nodes, values) for tile in tiles)

        def aggregate_tile(
            subjects: pa.Scalar,
            ratings: pa.Scalar,
            nodes: np.ndarray,
            values: np.ndarray,
        ) -> SimpleNamespace:
            tile = SimpleNamespace(scores=read_column(ratings, "score"))
            tile.node_at = np.searchsorted(
                nodes, read_column(ratings, "node_step").cumsum()
            )
            tile.subjects = np.frombuffer(subjects.as_py(), np.int64)
            tile.subject_at = read_column(ratings, "subject_at")
            tile.counts = np.bincount(tile.subject_at)
            terms = to_subject((value[tile.node_at] for value in values), tile.scores)
            tile.sums = np.array(
                [tile.counts, *(np.bincount(tile.subject_at, t) for t in terms)]
            )
            tile.split_at = np.flatnonzero(np.isin(tile.subjects, hot_subjects))
            return tile

        def sum_hot_subjects(packed: pa.Table, messages: pa.Table) -> pa.Table:
            _, tiles = unpack(packed, messages)
            return pa.concat_tables(map(extract_hot_sums, tiles))

        def extract_hot_sums(tile: SimpleNamespace) -> pa.Table:
            sums = pa.array(tile.sums.T[tile.split_at].tolist(), pa.list_(pa.float64()))
            return pa.table({"subject_id": tile.subjects[tile.split_at], "sums": sums})

        hot_totals = {}
        if hot_subjects:
            schema = "subject_id long, sums array<double>"
            partials = self._in_tiles(sum_hot_subjects, schema, spec.width, previous)
            grouped = partials.select("subject_id", F.posexplode("sums")).groupBy(
                "subject_id", "pos"
            )
            hot_totals = {
                (subject, pos): value
                for subject, pos, value in grouped.sum("col").collect()
            }

        def solve_tile(tile: SimpleNamespace) -> SimpleNamespace:
            for i in tile.split_at:
                tile.sums[:, i] = [
                    hot_totals[tile.subjects[i], pos] for pos in range(len(tile.sums))
                ]
            tile.all_counts = tile.sums[0]
            tile.values = np.asarray(solve_subjects(tile.sums[1:], tile.all_counts))
            return tile

        def solve_stack(
            packed: pa.Table, messages: pa.Table
        ) -> tuple[np.ndarray, Iterator]:
            nodes, tiles = unpack(packed, messages)
            return nodes, map(solve_tile, tiles)

        return solve_stack


@contextmanager
def rating_graph(ratings: DataFrame, by_score: bool = False) -> Iterator[RatingGraph]:
    """Build and cache a graph from materialized, cleaned ratings.

    Results are checkpointed, so they remain valid after the context exits. With ``by_score``, a
    rater has one node per score level, in ascending order.
    """
    spark = ratings.sparkSession
    detector = HotKeyDetector(ratings, ["rater_id"])
    tile_size = _RATINGS_PER_ROW * get_max_task_rows(spark)
    nodes_per_rater = len(SCORE_LEVELS) if by_score else 1
    stack_size = tile_size * max(_TILES_PER_STACK // nodes_per_rater, 1)
    num_stacks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(detector.row_count() / stack_size),
    )
    tiles = PartitionLabels.of(
        spark,
        num_stacks * max(math.ceil(detector.row_count() / (num_stacks * tile_size)), 1),
    )
    rater_ids = ratings.select("rater_id").distinct()
    partitioned_ids = rater_ids.repartition(_BLOCKS_PER_STACK * num_stacks, "rater_id")
    raters = measure_size(
        partitioned_ids.withColumn("rater", F.monotonically_increasing_id())
    )
    hot_subjects = (
        _find_hot_subjects(ratings, tile_size)
        if detector.row_count() > tile_size
        else []
    )

    batches = _index_nodes(
        ratings, detector, raters.rows, nodes_per_rater, tiles, hot_subjects
    )
    packed = _pack_tiles(
        batches, tiles, PartitionLabels.of(spark, num_stacks)
    ).persist()
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        packed.count()
        yield RatingGraph(packed, raters, num_stacks, nodes_per_rater, hot_subjects)
    finally:
        packed.unpersist()


def _index_nodes(
    ratings: DataFrame,
    detector: HotKeyDetector,
    raters: DataFrame,
    nodes_per_rater: int,
    tiles: PartitionLabels,
    hot_subjects: Sequence[int],
) -> DataFrame:
    """Return packed batches of ``(node, subject_id, score)``, keyed by tile.

    Hot raters are sharded for the index lookup.
    """
    partitions = PartitionLabels.for_rows(ratings.sparkSession, detector.row_count())
    hot_raters = detector.hot_keys(["rater_id"])
    pack = make_packer()
    unpack = make_unpacker()

    def assign_node_ids(batches: pa.Table, rater_lookup: pa.Table) -> pa.Table:
        if not len(batches):
            return batches
        rows = unpack(batches)
        nodes = (
            rater_lookup["rater"]
            .take(pc.index_in(rows["rater_id"], rater_lookup["rater_id"]))
            .to_numpy()
        )
        if nodes_per_rater > 1:
            level = (rows["score"].to_numpy() - SCORE_LEVELS[0]).astype(np.int64)
            nodes = nodes + nodes % 2**_PLACE_BITS * (nodes_per_rater - 1) + level
        columns = [rows["tile"], nodes, rows["subject_id"], rows["score"]]
        return pack(
            pa.table(
                columns, [PARTITION_COLUMN, "node", "subject_id", "score"]
            ).sort_by("node")
        )

    tile = tiles.by(
        "subject_id", F.when(F.col("subject_id").isin(hot_subjects), F.col("rater_id"))
    )
    keyed_ratings = ratings.dropna(subset="rater_id").select(
        partitions.by("rater_id", hot_raters.shard_by("subject_id")),
        tile.alias("tile"),
        "rater_id",
        F.col("subject_id").cast("long"),
        "score",
    )
    replicated = raters.withColumn(SHARD_COLUMN, hot_raters.every_shard())
    rater_lookup = partitions.grouped(
        replicated.select(partitions.by("rater_id", SHARD_COLUMN), "rater_id", "rater")
    )
    return (
        partitions.grouped(pack_rows(keyed_ratings))
        .cogroup(rater_lookup)
        .applyInArrow(assign_node_ids, PACKED_SCHEMA)
    )


def _pack_tiles(
    batches: DataFrame, tiles: PartitionLabels, stacks: PartitionLabels
) -> DataFrame:
    """Pack each tile into one compressed row and assign tiles to stacks round-robin."""
    tile_to_stack = dict(zip(tiles.labels, cycle(stacks.labels)))
    unpack = make_unpacker()

    def pack_tile(tile_batches: pa.Table) -> pa.Table:
        ratings = unpack(tile_batches).combine_chunks()
        ratings = ratings.sort_by([("node", "ascending"), ("subject_id", "ascending")])
        subjects, subject_idx = np.unique(
            ratings["subject_id"].to_numpy(), return_inverse=True
        )
        columns = {
            "node_step": np.diff(ratings["node"].to_numpy(), prepend=0),
            "subject_at": subject_idx.astype(np.int32),
            "score": ratings["score"].to_numpy().astype(float),
        }
        feather.write_feather(pa.table(columns), sink := pa.BufferOutputStream(), CODEC)
        tile = tile_batches[PARTITION_COLUMN][0].as_py()
        row = (
            tile_to_stack[tile],
            tile,
            subjects.tobytes(),
            sink.getvalue().to_pybytes(),
        )
        return pa.table(
            [[value] for value in row], ["stack", "tile", "subjects", "ratings"]
        )

    packed = tiles.grouped(batches).applyInArrow(pack_tile, _TILE_SCHEMA)
    return packed.repartition(stacks.count, "stack").sortWithinPartitions(
        "stack", "tile"
    )


def _find_hot_subjects(ratings: DataFrame, threshold: int) -> list[int]:
    """Estimate from a sample which subjects have more than ``threshold`` ratings.

    The estimate affects only partitioning, not results.
    """
    fraction = min(_SAMPLED_PER_TILE / threshold, 1.0)
    counts = ratings.sample(fraction, seed=0).groupBy("subject_id").count()
    return [
        row.subject_id
        for row in counts.filter(F.col("count") > fraction * threshold).collect()
    ]
