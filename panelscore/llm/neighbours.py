"""Nearest-neighbour search by inner product, using vantage-point trees (Yianilos, 1993).

An extra coordinate projects all vectors onto the unit sphere, where a larger inner product means a
smaller distance (Bachrach et al., 2014), so subtrees can be pruned with the triangle inequality.

A tree fitted to a sample partitions the space into regions. Each row is assigned to a shard of its
region, and each shard has its own tree. A query first searches one shard of its own region, then
uses the distance found there as a bound and visits only the regions that cannot be pruned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.functions.columns import named
from panelscore.llm.batches import map_values
from panelscore.llm.documents import hash_uniform
from panelscore.plans.joins import join_unique, measure_size
from panelscore.plans.materialize import checkpoint, checkpoint_with_metrics

# Rounding tolerances for unit-sphere distances and for scores relative to the maximum score.
_DISTANCE_TOLERANCE = 1e-6
_SCORE_TOLERANCE = 1e-12
_SAMPLE_ROWS_PER_REGION = 32


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for nearest-neighbour search.

    Attributes:
        neighbours: number of neighbours to return per query.
        relaxation: a subtree is pruned if its distance lower bound, times this factor, exceeds the
            distance to the farthest neighbour kept so far. A value of 1 gives an exact search.
        shard_rows, block_rows: approximate number of vectors and queries a task holds at once.
        leaf_rows: approximate number of vectors per leaf of a shard's tree.
        sample_rows: maximum number of vectors sampled to fit the region tree.
    """

    neighbours: int = 20
    relaxation: float = 2.0
    shard_rows: int = 8192
    block_rows: int = 4096
    leaf_rows: int = 128
    sample_rows: int = 32_768

    def __post_init__(self) -> None:
        if self.relaxation < 1 or self.neighbours < 1:
            raise ValueError(
                "the relaxation and the number of neighbours must be at least 1"
            )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the top-k ``vectors`` by inner product for each query, excluding the query's own id.

    The result has ``query_id``, a 1-based ``rank``, the neighbour's id and the ``score``, summed in
    double precision over the original components. Ties go to the smaller id. A query gets fewer
    neighbours than requested only if no more are available.

    A row is dropped if its integer id is null, or its vector is null, empty or zero or has a null
    or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Shorter vectors are zero-padded. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    points, point_stats = _prepare_vectors(vectors, id_column, vector_column)
    valid_queries, query_stats = _prepare_vectors(queries, id_column, vector_column)
    width = max(point_stats["width"] or 1, query_stats["width"] or 1)
    sphere = _SphereProjection(
        width, point_stats["norm"] or 1.0, point_stats["mean_norm"] or 1.0
    )
    index = _Index(points, point_stats["rows"], sphere, config)

    initial_probes = checkpoint(index.at_home(valid_queries))
    initial_results = checkpoint(
        index.search(initial_probes.withColumn("floor", F.lit(-math.inf)))
    )
    min_scores = (
        initial_results.groupBy("query_id")
        .agg(F.min("score").alias("floor"), F.count("*").alias("found"))
        .filter(F.col("found") == config.neighbours)
        .select(F.col("query_id").alias("id"), "floor")
    )
    bounded = join_unique(
        initial_probes, measure_size(min_scores), "id", "left"
    ).fillna({"floor": -math.inf})
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        initial_results.unionByName(index.search(index.further_visits(bounded)))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= config.neighbours)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, dict]:
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    valid_df = (
        df.select(
            named(id_column).cast("long"), named(vector_column).cast("array<double>")
        )
        .toDF("id", "vector")
        .filter(F.col("id").isNotNull() & (norm > 0) & (norm < math.inf))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    width = F.max(F.size("vector"))
    return checkpoint_with_metrics(
        valid_df,
        rows=F.count("*"),
        width=width,
        norm=F.max(norm),
        mean_norm=F.avg(norm),
    )


@dataclass(frozen=True)
class _SphereProjection:
    """Unit-sphere projection, given the maximum dimension (``width``) and maximum point ``norm``."""

    width: int
    norm: float
    mean_norm: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        padded = np.zeros((len(vectors), self.width))
        has_value = np.arange(self.width) < vectors.value_lengths().to_numpy()[:, None]
        padded[has_value] = vectors.flatten().to_numpy()
        return padded

    def lift_points(self, points: np.ndarray) -> np.ndarray:
        scaled = points / self.norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, queries: np.ndarray) -> np.ndarray:
        normalized = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return np.column_stack([normalized, np.zeros(len(queries))])

    def top_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum possible score, which corresponds to distance 0."""
        return np.linalg.norm(queries, axis=1) * self.norm

    def reach(
        self, min_scores: np.ndarray, max_scores: np.ndarray, relaxation: float
    ) -> np.ndarray:
        """Return the search radius for scores above ``min_scores``.

        The projection keeps lower-norm points a minimum distance from every query. That part of the
        distance is not relaxed; otherwise, with unequal norms, no point would be within the radius.
        """
        exact_radius = _score_to_distance(min_scores, max_scores)
        base_radius = np.minimum(
            _score_to_distance(self.mean_norm, self.norm), exact_radius
        )
        return np.sqrt(
            base_radius**2 + (exact_radius**2 - base_radius**2) / relaxation**2
        )


def _score_to_distance(
    score: np.ndarray | float, max_score: np.ndarray | float = 1.0
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * score / max_score, 0))


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree of unit vectors. Child ``2n`` holds those within node ``n``'s radius."""

    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: int) -> VantageTree:
        """Split at median distances from seeded vantage points into at least ``min_leaves`` leaves."""
        size = 1 << (max(min_leaves, 1) - 1).bit_length()
        tree = cls(np.zeros((size, points.shape[1])), np.full(size, 2.0))
        rng = np.random.default_rng(0)
        points_by_node = {1: points}
        for node in range(1, size):
            subset = points_by_node.pop(node)
            outside = np.zeros(len(subset), bool)
            if len(subset):
                tree.vantage[node] = subset[rng.integers(len(subset))]
                distances = _score_to_distance(subset @ tree.vantage[node])
                tree.radius[node] = np.median(distances)
                outside = distances > tree.radius[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                subset[~outside],
                subset[outside],
            )
        return tree

    @property
    def leaves(self) -> int:
        return len(self.radius)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            distances = _score_to_distance((points * self.vantage[node]).sum(axis=1))
            node = 2 * node + (distances > self.radius[node])
        return node - self.leaves

    def visit(
        self, queries: np.ndarray, search_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of queries in range. Radii may shrink during iteration."""
        stack = [(1, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, query_idx, lower_bound = stack.pop()
            in_range = lower_bound <= search_radii[query_idx] + _DISTANCE_TOLERANCE
            query_idx = query_idx[in_range]
            lower_bound = lower_bound[in_range]
            if len(query_idx) and node >= self.leaves:
                yield node - self.leaves, query_idx
            elif len(query_idx):
                margin = (
                    _score_to_distance(queries[query_idx] @ self.vantage[node])
                    - self.radius[node]
                )
                stack.append(
                    (2 * node + 1, query_idx, np.maximum(lower_bound, -margin))
                )
                stack.append((2 * node, query_idx, np.maximum(lower_bound, margin)))


class _Index:
    """Points partitioned by ``region`` and ``shard``. Large regions, even of duplicates, are split."""

    def __init__(
        self,
        points: DataFrame,
        num_points: int,
        sphere: _SphereProjection,
        config: SearchConfig,
    ) -> None:
        self._sphere, self._search = sphere, config
        num_regions = min(
            math.ceil(num_points / config.shard_rows),
            config.sample_rows // _SAMPLE_ROWS_PER_REGION,
        )
        sample_size = num_regions * _SAMPLE_ROWS_PER_REGION
        sample_df = points.filter(
            hash_uniform("id") * num_points <= 2 * sample_size
        ).orderBy(hash_uniform("id"), "id")
        sample = sphere.matrix(sample_df.limit(sample_size).toArrow()["vector"])
        self._tree = VantageTree.fit(sphere.lift_points(sample), num_regions)
        assigned_df = checkpoint(self._with_region(points, sphere.lift_points))
        self._shards = self._pieces(
            assigned_df.groupBy("region").count(), config.shard_rows
        )
        self._points = assigned_df.withColumn(
            "shard", F.pmod(F.hash("id"), self._shards)
        )

    def at_home(self, queries: DataFrame) -> DataFrame:
        """Assign each query to an initial shard in its own region."""
        assigned_df = self._with_region(queries, self._sphere.lift_queries)
        return assigned_df.withColumn("shard", F.pmod(F.hash("id"), self._shards))

    def further_visits(self, initial_probes: DataFrame) -> DataFrame:
        """Route each query to every other shard that may contain a score above its ``floor``."""
        sphere = self._sphere
        tree = self._tree
        relaxation = self._search.relaxation

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                queries = sphere.matrix(batch["vector"])
                min_scores = batch["floor"].to_numpy()
                search_radii = sphere.reach(
                    min_scores, sphere.top_scores(queries), relaxation
                )
                for region, query_idx in tree.visit(
                    sphere.lift_queries(queries), search_radii
                ):
                    regions = pa.array(np.full(len(query_idx), region, np.int32))
                    yield batch.take(query_idx).append_column("region", regions)

        shard_key = F.struct("region", "shard")
        input_df = initial_probes.select(
            "id", "vector", "floor", shard_key.alias("home")
        )
        routed_df = input_df.mapInArrow(
            route_queries, input_df.withColumn("region", F.lit(0)).schema
        )
        all_shards = F.explode(F.sequence(F.lit(0), self._shards - 1))
        return (
            checkpoint(routed_df)
            .withColumn("shard", all_shards)
            .filter(shard_key != F.col("home"))
        )

    def search(self, probes: DataFrame) -> DataFrame:
        """Return the top-k points for each query and probed shard, processing queries in blocks."""
        sphere, config = self._sphere, self._search
        queries_per_shard = probes.groupBy("region").agg(F.count("*") / self._shards)
        num_blocks = self._pieces(queries_per_shard, config.block_rows)
        group_keys = ("region", "shard", "block")
        points = self._points.withColumn(
            "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )
        queries = probes.withColumn(
            "block", F.pmod(F.hash(F.lit("block"), "id"), num_blocks)
        )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _ShardSearch(shard.sort_by("id"), block, sphere, config).run()

        cogrouped = points.groupBy(*group_keys).cogroup(
            queries.drop("home").groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(
            search_shard, "query_id long, id long, score double"
        )

    def _with_region(
        self, df: DataFrame, project: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        sphere, tree = self._sphere, self._tree
        return map_values(
            df,
            F.col("vector"),
            lambda vectors: [tree.leaf_of(project(sphere.matrix(vectors)))],
            "region int",
            keep=("id", "vector"),
        )

    def _pieces(self, region_sizes: DataFrame, rows_per_split: int) -> Column:
        """Return the number of splits for each row's region, given the size of each region."""
        size_by_region = dict(region_sizes.collect())
        regions = range(self._tree.leaves)
        split_counts = [
            math.ceil(size_by_region.get(region, 1) / rows_per_split)
            for region in regions
        ]
        return F.lit(split_counts)[F.col("region")]


class _ShardSearch:
    """Vectorized search of one shard's tree for a block of queries."""

    def __init__(
        self,
        shard: pa.Table,
        block: pa.Table,
        sphere: _SphereProjection,
        config: SearchConfig,
    ) -> None:
        self.sphere, self.search = sphere, config
        self.ids = shard["id"].to_numpy()
        self.points = sphere.matrix(shard["vector"])
        self.query_ids = block["id"].to_numpy()
        self.queries = sphere.matrix(block["vector"])
        self.top_scores = sphere.top_scores(self.queries)
        self.floor = block["floor"].to_numpy().copy()
        self.reach = sphere.reach(self.floor, self.top_scores, config.relaxation)
        self.best_scores = np.full((len(block), config.neighbours), -np.inf)
        self.best_ids = np.zeros(self.best_scores.shape, np.int64)

    def run(self) -> pa.Table:
        points = self.sphere.lift_points(self.points)
        queries = self.sphere.lift_queries(self.queries)
        tree = VantageTree.fit(points, math.ceil(len(points) / self.search.leaf_rows))
        point_leaves = tree.leaf_of(points)
        query_leaves = tree.leaf_of(queries)
        # Scan each query's own leaf first to tighten its search radius before pruning.
        for leaf in np.unique(query_leaves):
            self._scan(
                np.flatnonzero(query_leaves == leaf),
                np.flatnonzero(point_leaves == leaf),
            )
        for leaf, query_idx in tree.visit(queries, self.reach):
            self._scan(
                query_idx[query_leaves[query_idx] != leaf],
                np.flatnonzero(point_leaves == leaf),
            )
        hit_idx = np.nonzero(self.best_scores > -np.inf)
        columns = [
            self.query_ids[hit_idx[0]],
            self.best_ids[hit_idx],
            self.best_scores[hit_idx],
        ]
        return pa.table(columns, names=["query_id", "id", "score"])

    def _scan(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        for start in range(0, len(point_idx), self.search.leaf_rows):
            chunk = point_idx[start : start + self.search.leaf_rows]
            threshold = (
                self.floor[query_idx] - _SCORE_TOLERANCE * self.top_scores[query_idx]
            )
            is_candidate = (
                self.queries[query_idx] @ self.points[chunk].T >= threshold[:, None]
            )
            row, column = np.nonzero(
                is_candidate & (self.query_ids[query_idx, None] != self.ids[chunk])
            )
            if len(row):
                self._admit(query_idx[row], chunk[column])

    def _admit(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        # Sum in dimension order so that identical vectors tie, regardless of which leaf they are in.
        scores = np.zeros(len(query_idx))
        for dim in range(self.sphere.width):
            scores += self.queries[query_idx, dim] * self.points[point_idx, dim]

        unique_idx = np.unique(query_idx)
        k = self.search.neighbours
        query_idx = np.concatenate([query_idx, np.repeat(unique_idx, k)])
        ids = np.concatenate([self.ids[point_idx], self.best_ids[unique_idx].ravel()])
        scores = np.concatenate([scores, self.best_scores[unique_idx].ravel()])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], unique_idx)[:, None] + np.arange(k)
        ]
        self.best_ids[unique_idx], self.best_scores[unique_idx] = (
            ids[top_k],
            scores[top_k],
        )
        self.floor[unique_idx] = np.maximum(
            self.floor[unique_idx], self.best_scores[unique_idx, -1]
        )
        self.reach[:] = self.sphere.reach(
            self.floor, self.top_scores, self.search.relaxation
        )
