"""A k-nearest-neighbour join between two large tables, neither of which is broadcast.

Candidates are stored in a two-level inverted file index. Each query first probes its nearest block,
which bounds the distance to its k-th neighbour. It is then routed once to each other block whose
boundary lies within that bound (Lu et al., "Efficient Processing of k Nearest Neighbor Joins
using MapReduce", 2012). Within a block, cells are pruned using the triangle inequality.

This search is exact, but pruning is ineffective in high dimensions. For approximate search, probes
and comparisons can be limited by a budget that grows with the square root of the table size.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    lit,
    row_number,
    sqrt,
    when,
)

from sidewise.functions.numbers import round_double
from sidewise.operators.clusters import BLOCK_ROWS, InvertedFile
from sidewise.operators.groups import top_n_per_group
from sidewise.operators.matrices import as_matrix, row_chunks, squared_distances
from sidewise.schema import MATCH_KEY, PROBABILITY_COLUMN
from sidewise.session import materialize

_TIE_DECIMALS = 9
_MIN_BUDGETED_NEIGHBORS = 100
_MAX_HELD_PAIRS = 200_000


class SearchBudget(NamedTuple):
    """Per-query limits for a search over ``n`` candidates.

    A query probes at most its ``probes * sqrt(blocks)`` nearest blocks and is compared with about
    ``comparisons * sqrt(k * n)`` candidates from its nearest cells, favouring the nearest blocks.
    A small ``k`` barely reduces the work needed, so the budget treats ``k`` as at least 100.
    Blocks hold about ``block_rows`` candidates, and cells about ``cell_rows``.
    """

    probes: float
    comparisons: float
    cell_rows: int
    block_rows: int = BLOCK_ROWS


EXACT = SearchBudget(probes=math.inf, comparisons=math.inf, cell_rows=256)
APPROXIMATE = SearchBudget(probes=2.5, comparisons=2.5, cell_rows=32)


def nearest_neighbors(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    effort: SearchBudget = EXACT,
    carry: Sequence[str] = (),
    key: str = MATCH_KEY,
    work: Accumulator | None = None,
) -> DataFrame:
    """Find each query's ``k`` nearest candidates by Euclidean distance between ``features``.

    Returns the query's key, ``neighbor_rank``, ``neighbor_id``, ``distance`` and the neighbour's
    columns in ``carry``. Squared distances that agree to nine decimals are ordered by key.
    ``work`` counts the distances computed to candidates and cells, for tuning ``effort``.
    """
    point_cols = [col(key).cast("string").alias("id"), "features"]
    # Among candidates with identical features, only the first k by key can be neighbours.
    candidates_df = top_n_per_group(
        candidates_df.select(*point_cols, *carry), ["features"], ["id"], k
    )
    index = InvertedFile.of(
        materialize(candidates_df), effort.block_rows, effort.cell_rows
    )
    schema = candidates_df.selectExpr(
        "id", "id AS neighbor_id", "0D AS squared", *carry
    ).schema
    budgets = _allocate_block_budgets(effort, k, index)

    def search_blocks(df: DataFrame, ranks: slice) -> DataFrame:
        routed_df = materialize(
            df.withColumn("stops", _select_probe_blocks(index, budgets, ranks))
        )
        search_fn = partial(_search_tile, k, carry, work)
        return index.meet(routed_df, search_fn, schema.toNullable().toDDL())

    query_points_df = queries_df.select(*point_cols)
    pairs_df = search_blocks(
        query_points_df.withColumn("bound", lit(math.inf)), slice(1)
    )
    if len(budgets) > 1:
        pairs_df = materialize(pairs_df)
        nearest_df = top_n_per_group(
            pairs_df.select("id", "squared"), ["id"], ["squared"], k
        )
        bounds_df = nearest_df.groupBy("id").agg(
            when(count("*") == k, F.max("squared")).alias("bound")
        )
        bounded_queries_df = query_points_df.join(bounds_df, "id", "left").fillna(
            math.inf, "bound"
        )
        pairs_df = pairs_df.union(search_blocks(bounded_queries_df, slice(1, None)))

    window = Window.partitionBy("id").orderBy(
        round_double(col("squared"), _TIE_DECIMALS), "neighbor_id"
    )
    return pairs_df.select(
        col("id").alias(key),
        row_number().over(window).alias("neighbor_rank"),
        "neighbor_id",
        sqrt("squared").alias("distance"),
        *carry,
    ).filter(col("neighbor_rank") <= k)


def neighbor_vote(
    queries_df: DataFrame,
    labelled_df: DataFrame,
    k: int,
    effort: SearchBudget = EXACT,
    key: str = MATCH_KEY,
) -> DataFrame:
    """Return the number of ``neighbors`` and their mean label for each query."""
    votes_df = (
        nearest_neighbors(queries_df, labelled_df, k, effort, carry=["label"], key=key)
        .groupBy(key)
        .agg(
            count("*").cast("int").alias("neighbors"),
            avg("label").alias(PROBABILITY_COLUMN),
        )
    )
    return queries_df.select(key).join(votes_df, key, "left").fillna(0, "neighbors")


def _allocate_block_budgets(
    effort: SearchBudget, k: int, index: InvertedFile
) -> np.ndarray:
    """Split a query's comparison budget across the blocks it may probe, nearest first."""
    num_blocks = len(index.shards)
    weights = 1 / np.arange(
        1, math.ceil(min(num_blocks, effort.probes * math.sqrt(num_blocks))) + 1
    )
    total = effort.comparisons * math.sqrt(
        max(k, _MIN_BUDGETED_NEIGHBORS) * max(index.size, 1)
    )
    return total * weights / weights.sum()


def _select_probe_blocks(
    index: InvertedFile, budgets: np.ndarray, ranks: slice
) -> Column:
    """Select the blocks at the given distance ranks whose boundary is within the query's bound.

    A block's boundary with the nearest block is the hyperplane halfway between their centroids. Its
    distance is the difference of the squared distances to the centroids, over twice their separation.
    """
    broadcast_centroids = index.centres

    @arrow_udf("array<struct<block: int, budget: double>>")
    def select_probes(vectors: pa.Array, bounds: pa.Array) -> pa.Array:
        points = as_matrix(vectors)
        bounds = bounds.to_numpy()
        probes = []
        centroids = (
            broadcast_centroids.value
            if broadcast_centroids.value.size
            else np.zeros_like(points[:1])
        )
        for chunk in row_chunks(len(points), len(centroids)):
            sq_dists = squared_distances(points[chunk], centroids)
            margin = 2 * _margins(points[chunk], centroids)
            order = sq_dists.argsort(axis=1, kind="stable")[:, : len(budgets)]
            separation = np.sqrt(
                squared_distances(centroids[order[:, 0]], centroids) + margin
            )
            boundary_dists = (
                sq_dists - sq_dists.min(axis=1, keepdims=True) - margin
            ) / (2 * separation)
            within_bound = np.take_along_axis(boundary_dists, order, 1) <= np.sqrt(
                bounds[chunk, None] + margin
            )
            probes += [
                list(zip(blocks[mask].tolist(), budgets[ranks][mask].tolist()))
                for blocks, mask in zip(order[:, ranks], within_bound[:, ranks])
            ]
        return pa.array(
            probes, pa.list_(pa.struct({"block": pa.int32(), "budget": pa.float64()}))
        )

    return select_probes("features", "bound")


def _search_tile(
    k: int,
    carry: Sequence[str],
    work: Accumulator | None,
    visits: pa.Table,
    members: pa.Table,
) -> Iterator[pa.Table]:
    """Pair each query in ``visits`` with its k nearest ``members`` within its bound, cell by cell.

    Queries are processed in batches so that memory use does not grow with their number.
    """
    members = members.sort_by("id")
    candidates = as_matrix(members["features"])
    cell_ids = members["cell"].to_numpy()
    cell_order = cell_ids.argsort(kind="stable")
    cells = np.split(cell_order, np.flatnonzero(np.diff(cell_ids[cell_order])) + 1)
    centroids = np.array([candidates[cell].mean(axis=0) for cell in cells])
    radii = [
        np.linalg.norm(candidates[cell] - centroid, axis=1).max()
        for cell, centroid in zip(cells, centroids)
    ]
    cell_sizes = np.array([len(cell) for cell in cells])

    batch_size = max(1, _MAX_HELD_PAIRS // max(k, 1))
    for start in range(0, len(visits), batch_size):
        batch = visits.slice(start, batch_size)
        points = as_matrix(batch["features"])
        top_k = _TopKNeighbors(points, candidates, batch["bound"].to_numpy(), k)
        within_budget = _select_cells_within_budget(
            points, centroids, cell_sizes, batch["budget"].to_numpy()
        )
        num_comparisons = within_budget.size
        for cell, centroid, radius, query_mask in zip(
            cells, centroids, radii, within_budget
        ):
            rows = np.flatnonzero(query_mask)
            lower_bounds = np.linalg.norm(points[rows] - centroid, axis=1) - radius
            rows = rows[lower_bounds <= np.sqrt(top_k.limits[rows])]
            num_comparisons += len(rows) * len(cell)
            for chunk in row_chunks(len(rows), len(cell), _MAX_HELD_PAIRS):
                top_k.offer(rows[chunk], cell)
        if work is not None:
            work.add(num_comparisons)

        query_idx, candidate_idx, sq_dists = top_k.trimmed()
        yield pa.table(
            {
                "id": batch["id"].take(query_idx),
                "neighbor_id": members["id"].take(candidate_idx),
                "squared": sq_dists,
                **{name: members[name].take(candidate_idx) for name in carry},
            }
        )


def _select_cells_within_budget(
    points: np.ndarray,
    centroids: np.ndarray,
    cell_sizes: np.ndarray,
    budgets: np.ndarray,
) -> np.ndarray:
    """Return a cell-by-query mask of the cells within each query's budget, taken nearest first."""
    within_budget = np.empty((len(points), len(centroids)), bool)
    for chunk in row_chunks(len(points), len(centroids)):
        order = squared_distances(points[chunk], centroids).argsort(axis=1)
        prior_comparisons = cell_sizes[order].cumsum(axis=1) - cell_sizes[order]
        np.put_along_axis(
            within_budget[chunk],
            order,
            prior_comparisons < budgets[chunk, None],
            axis=1,
        )
    return within_budget.T


class _TopKNeighbors:
    """Running top-k candidates per query, with squared-distance pruning bounds in ``limits``."""

    def __init__(
        self, points: np.ndarray, others: np.ndarray, bounds: np.ndarray, k: int
    ):
        self._points = points
        self._others = others
        self._k = k
        self._margins = _margins(points, others).ravel()
        self.limits = bounds + self._margins
        self._pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self._untrimmed = 0

    def offer(self, rows: np.ndarray, members: np.ndarray) -> None:
        """Prefilter pairs by matrix product, then record precise distances for those that pass."""
        points = self._points[rows]
        candidates = self._others[members]
        within_bound = squared_distances(points, candidates) <= self.limits[rows, None]
        query_idx, candidate_idx = np.divmod(np.flatnonzero(within_bound), len(members))
        for chunk in row_chunks(len(query_idx), points.shape[1]):
            offsets = points[query_idx[chunk]] - candidates[candidate_idx[chunk]]
            sq_dists = np.einsum("ij,ij->i", offsets, offsets)
            self._pairs.append(
                (rows[query_idx[chunk]], members[candidate_idx[chunk]], sq_dists)
            )
        self._untrimmed += len(query_idx)
        if self._untrimmed > self._k * len(self._points):
            self.trimmed()

    def trimmed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep each query's k nearest candidates, breaking ties by index, and tighten its bound."""
        query_idx, candidate_idx, sq_dists = map(np.concatenate, zip(*self._pairs))
        order = np.lexsort([candidate_idx, sq_dists.round(_TIE_DECIMALS), query_idx])
        counts = np.bincount(query_idx, minlength=len(self._points))
        rank = np.arange(len(order)) - np.repeat(counts.cumsum() - counts, counts)
        kth_idx = order[rank == self._k - 1]
        top_k_idx = order[rank < self._k]
        np.minimum.at(
            self.limits,
            query_idx[kth_idx],
            sq_dists[kth_idx] + self._margins[query_idx[kth_idx]],
        )
        self._pairs, self._untrimmed = [
            (query_idx[top_k_idx], candidate_idx[top_k_idx], sq_dists[top_k_idx])
        ], 0
        return self._pairs[0]


def _margins(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return a per-point tolerance covering ties and rounding error in ``squared_distances``."""
    sq_norms = (
        np.square(points).sum(axis=1, keepdims=True)
        + np.square(others).sum(axis=1).max()
    )
    return 2 * 10.0**-_TIE_DECIMALS + 1e-12 * sq_norms
