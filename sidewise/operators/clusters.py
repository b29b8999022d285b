"""A two-level inverted file (IVF) index: large blocks of points, subdivided into small cells.

Points have a string ``id`` and a ``features`` vector. Blocks are the unit of shuffling, and cells
are the unit of search pruning. Only the block centroids are broadcast.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from sidewise.functions.arrays import lookup_by_index
from sidewise.operators.matrices import (
    Arrays,
    as_matrix,
    estimate_num_partitions,
    row_chunks,
    squared_distances,
    sum_over_batches,
)
from sidewise.session import estimate_core_count, materialize

BLOCK_ROWS = 65_536

_MAX_CENTRE_ENTRIES = 16_000_000
_CLUSTERING_PASSES = 3
_MIN_TILE_VISITS = 256
_MAX_TILE_VISITS = 16_384


@dataclass(frozen=True)
class InvertedFile:
    """An index of ``members``, each assigned to its nearest ``block`` and a ``cell`` within it.

    Oversized blocks are hash-partitioned into ``shards``, each with its own cells.
    """

    members: DataFrame
    size: int
    shards: list[int]
    centres: Broadcast

    @classmethod
    def of(cls, points: DataFrame, block_rows: int, cell_rows: int) -> "InvertedFile":
        """Build an index with the target block and cell sizes. Scans ``points`` several times."""
        centroids = _fit_block_centroids(points, block_rows)
        broadcast_centroids = points.sparkSession.sparkContext.broadcast(centroids)

        @arrow_udf("int")
        def find_nearest_block(vectors: pa.Array) -> pa.Array:
            return pa.array(
                _find_nearest_centroids(as_matrix(vectors), broadcast_centroids.value),
                pa.int32(),
            )

        def assign_cells(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("id")
            cell_ids = _cluster_shard(
                as_matrix(shard["features"]), math.ceil(len(shard) / cell_rows)
            )
            return shard.append_column("cell", pa.array(cell_ids, pa.int32()))

        assigned_df = points.withColumn("block", lit(0))
        if len(centroids) > 1:
            assigned_df = materialize(
                points.withColumn("block", find_nearest_block("features"))
            )
        block_sizes = _count_rows_per_block(assigned_df, len(centroids))
        shard_counts = [math.ceil(size / (2 * block_rows)) for size in block_sizes]
        assigned_df = assigned_df.withColumn("shard", _hash_to_shard(shard_counts))
        members = (
            assigned_df.repartition(max(sum(shard_counts), 1), "block", "shard")
            .groupBy("block", "shard")
            .applyInArrow(
                assign_cells, assigned_df.withColumn("cell", lit(0)).schema.toNullable()
            )
        )
        return cls(
            materialize(members), sum(block_sizes), shard_counts, broadcast_centroids
        )

    def meet(
        self,
        queries: DataFrame,
        compare: Callable[[pa.Table, pa.Table], Iterator[pa.Table]],
        schema: str,
    ) -> DataFrame:
        """Call ``compare(probes, members)`` for each query's ``stops``: (block, budget) pairs.

        A query is replicated to each shard of a probed block, with the budget split between them.
        Each block's probes are split into groups of bounded size, so hot blocks span many tasks.
        The output of ``compare`` is streamed, so a task never holds all of its results in memory.
        """
        num_shards = lookup_by_index(self.shards, "int", "block")
        probes = (
            queries.select("*", inline("stops")).drop("stops").filter(num_shards > 0)
        )
        probe_counts = _count_rows_per_block(probes, len(self.shards))
        num_cores = estimate_core_count(probes.sparkSession)
        probes_per_group = min(
            max(sum(probe_counts) / num_cores, _MIN_TILE_VISITS), _MAX_TILE_VISITS
        )
        group_counts = [math.ceil(count / probes_per_group) for count in probe_counts]
        tile_offsets = np.cumsum([0, *np.multiply(group_counts, self.shards)]).tolist()
        tile_id = (
            lookup_by_index(tile_offsets, "int", "block")
            + col("group") * num_shards
            + col("shard")
        )

        def key_by_tile(rows: DataFrame, struct_name: str) -> DataFrame:
            return rows.select(tile_id.alias("tile"), struct("*").alias(struct_name))

        def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunk_pairs = (
                (batch["visit"].drop_null(), batch["member"].drop_null())
                for batch in batches
            )
            tile_probes, tile_members = map(
                pa.Table.from_struct_array, map(pa.chunked_array, zip(*chunk_pairs))
            )
            if len(tile_probes) and len(tile_members):
                for result in compare(tile_probes, tile_members):
                    yield from result.to_batches()

        probes = probes.withColumns(
            {
                "group": _hash_to_shard(group_counts),
                "budget": col("budget") / num_shards,
            }
        )
        candidates = self.members.filter(
            lookup_by_index(group_counts, "int", "block") > 0
        )
        return (
            key_by_tile(
                probes.withColumn("shard", _explode_shards(self.shards)), "visit"
            )
            .unionByName(
                key_by_tile(
                    candidates.withColumn("group", _explode_shards(group_counts)),
                    "member",
                ),
                True,
            )
            .repartition(max(2 * tile_offsets[-1], 1), "tile")
            .groupBy("tile")
            .applyInArrow(compare_tile, schema)
        )


def _hash_to_shard(counts_by_block: list[int]) -> Column:
    return pmod(xxhash64("id"), lookup_by_index(counts_by_block, "int", "block")).cast(
        "int"
    )


def _explode_shards(counts_by_block: list[int]) -> Column:
    return explode(
        sequence(lit(0), lookup_by_index(counts_by_block, "int", "block") - 1)
    )


def _fit_block_centroids(points: DataFrame, block_rows: int) -> np.ndarray:
    """Initialize centroids from points sampled by hash, then run a few k-means iterations."""
    num_points, num_features = points.agg(
        F.count("*"), F.max(array_size("features"))
    ).first()
    num_blocks = math.ceil(num_points / block_rows)
    if num_blocks <= 1:
        return np.zeros((1, num_features or 0))
    if num_blocks * num_features > _MAX_CENTRE_ENTRIES:
        raise ValueError(
            f"{num_blocks:,} centres are too many to broadcast; use larger blocks"
        )
    centroids = as_matrix(
        points.orderBy(xxhash64("id")).limit(num_blocks).toArrow()["features"]
    )
    num_partitions = estimate_num_partitions(num_points, num_features)
    vectors = points.select("features").coalesce(num_partitions)

    def sum_batch(batch: pa.RecordBatch) -> Arrays:
        return _sum_by_centroid(as_matrix(batch["features"]), centroids)

    for _ in range(_CLUSTERING_PASSES):
        centroids = _compute_centroids(
            *sum_over_batches(vectors, sum_batch, num_partitions)
        )
    return centroids


def _cluster_shard(points: np.ndarray, num_cells: int) -> np.ndarray:
    """Run k-means locally on one shard and return each point's cell index."""
    centroids = points[
        np.random.default_rng(0).choice(len(points), num_cells, replace=False)
    ]
    for _ in range(_CLUSTERING_PASSES):
        centroids = _compute_centroids(*_sum_by_centroid(points, centroids))
    return _find_nearest_centroids(points, centroids)


def _sum_by_centroid(points: np.ndarray, centroids: np.ndarray) -> Arrays:
    assignments = _find_nearest_centroids(points, centroids)
    sums = np.zeros_like(centroids)
    np.add.at(sums, assignments, points)
    return [sums, np.bincount(assignments, minlength=len(centroids))]


def _compute_centroids(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return sums[counts > 0] / counts[counts > 0, None]


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = row_chunks(len(points), len(centroids))
    return np.concatenate(
        [squared_distances(points[rows], centroids).argmin(1) for rows in chunks]
    )


def _count_rows_per_block(rows: DataFrame, num_blocks: int) -> list[int]:
    counts = dict(rows.groupBy("block").count().collect())
    return [counts.get(block, 0) for block in range(num_blocks)]
