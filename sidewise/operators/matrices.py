"""NumPy operations inside Spark tasks, for matrix products that are hard to express in SQL.

Tasks receive rows as Arrow batches. Only aggregates, whose size depends on the model, are collected.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import starmap
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from sidewise.session import estimate_core_count

Arrays = list[np.ndarray]

_MAX_CHUNK_CELLS = 1_000_000

# A partition holds 4 to 128 MB of doubles. Per-row overhead is equivalent to a few dozen cells.
_ROW_COST_IN_CELLS = 40
_MIN_CELLS_PER_PARTITION = 500_000
_MAX_CELLS_PER_PARTITION = 16_000_000
_MAX_SMALL_PARTITIONS = 16

# The minimum prevents low parallelism while the cluster is still acquiring executors.
_TASKS_PER_CORE = 3
_MIN_TASK_LIMIT = 256

_MERGE_FAN_IN = 16
_SUMS = pa.schema({"task": pa.int32(), "number": pa.int32(), "value": pa.binary()})


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix, one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // len(vectors))


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances in one matrix product; error scales with the norms."""
    left = np.column_stack(
        [-2 * points, np.square(points).sum(axis=1), np.ones(len(points))]
    )
    right = np.column_stack(
        [others, np.ones(len(others)), np.square(others).sum(axis=1)]
    )
    return left @ right.T


def row_chunks(
    rows: int, columns: int, max_cells: int = _MAX_CHUNK_CELLS
) -> Iterator[slice]:
    """Return row slices for processing a matrix that is too large to hold in memory at once."""
    step = max(1, max_cells // columns)
    return (slice(start, start + step) for start in range(0, rows, step))


def estimate_num_partitions(rows: int, width: int) -> int:
    """Estimate a partition count for repeated passes over a matrix of this shape.

    Each partition must fit in memory and be large enough to justify the task overhead. The count
    depends only on the data, because seeded fits generate their random numbers per partition.
    """
    cells = rows * (width + _ROW_COST_IN_CELLS)
    preferred_partitions = min(cells // _MIN_CELLS_PER_PARTITION, _MAX_SMALL_PARTITIONS)
    return max(1, preferred_partitions, math.ceil(cells / _MAX_CELLS_PER_PARTITION))


def sum_over_batches(
    rows: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    num_partitions: int,
) -> Arrays:
    """Sum the arrays from ``map_batch`` across all batches. Empty input gives an empty list."""
    return [
        *merge_over_batches(
            rows, lambda batch: enumerate(map_batch(batch)), num_partitions
        ).values()
    ]


def merge_over_batches(
    rows: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Iterable[tuple[int, Any]]],
    num_partitions: int,
    merge: Callable[[Any, Any], Any] = np.add,
    finish: Callable[[int, Any], Any] | None = None,
) -> dict[int, Any]:
    """Reduce the key-value pairs from all batches to one total per key, sorted by key.

    The input is coalesced to a few tasks per core, so the number of partial aggregates scales with
    the cluster rather than the data. These are tree-reduced, with the last stage partitioned by
    key. Only the final totals are collected, after applying ``finish(key, total)`` if given.
    """
    num_tasks = min(
        num_partitions,
        max(_MIN_TASK_LIMIT, _TASKS_PER_CORE * estimate_core_count(rows.sparkSession)),
    )
    df = rows.coalesce(num_tasks)
    while num_tasks > 1:
        df = _merge_within_partitions(df, map_batch, merge)
        map_batch = _iter_keyed_partials
        num_groups = math.ceil(num_tasks / _MERGE_FAN_IN)
        repartition_args = (
            (num_groups, "task") if num_groups > 1 else (num_tasks, "number")
        )
        df = df.repartitionById(*repartition_args)
        num_tasks = num_groups
    totals = _merge_within_partitions(df, map_batch, merge, finish).toArrow()
    return dict(_iter_keyed_partials(totals.sort_by("number")))


def tree_sum_by_key(
    rdd: RDD, numbers: int, num_partitions: int, collect_factor: int = 1
) -> dict[int, np.ndarray]:
    """Tree-sum an RDD of arrays with keys in ``range(numbers)``, in as few stages as possible.

    Each task merges at most ``_MERGE_FAN_IN`` partial sums. The driver collects at most
    ``collect_factor`` times that many, or one per key.
    """

    def sum_partition(
        partition: Iterable[tuple[int, np.ndarray]],
    ) -> Iterable[tuple[int, np.ndarray]]:
        return local_sum_by_key(
            (key % numbers, value) for key, value in partition
        ).items()

    def sum_and_salt(
        groups: int, partition_id: int, partition: Iterable
    ) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (partition_id % groups * numbers + key, total)
            for key, total in sum_partition(partition)
        )

    while (
        num_partitions > 1 and num_partitions * numbers > collect_factor * _MERGE_FAN_IN
    ):
        num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
        rdd = rdd.mapPartitionsWithIndex(partial(sum_and_salt, num_partitions))
        rdd = rdd.partitionBy(
            num_partitions * numbers,
            partial(_partition_for_key, numbers, num_partitions),
        )
    return local_sum_by_key(rdd.mapPartitions(sum_partition).collect())


def local_sum_by_key(pairs: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Sum arrays by key locally. The first array for each key is modified in place."""
    totals: dict[int, np.ndarray] = {}
    for key, value in pairs:
        if key in totals:
            totals[key] += value
        else:
            totals[key] = value
    return totals


def _partition_for_key(numbers: int, groups: int, key: int) -> int:
    """Map each salted key to its own partition, keeping those of one original key consecutive."""
    return key % numbers * groups + key // numbers


def unpickle_column(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Deserialize a binary column of objects pickled by earlier tasks of the same job."""
    return (pickle.loads(entry.as_buffer()) for entry in column)


def _iter_keyed_partials(sums: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, Any]]:
    return zip(sums["number"].to_pylist(), unpickle_column(sums["value"]))


def _merge_within_partitions(
    rows: DataFrame,
    map_batch: Callable,
    merge: Callable,
    finish: Callable | None = None,
) -> DataFrame:
    """Reduce the key-value pairs from ``map_batch`` to one row per partition and key."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, Any] = {}
        for batch in filter(len, batches):
            for key, value in map_batch(batch):
                totals[key] = merge(totals[key], value) if key in totals else value
        if totals:
            values = starmap(finish, totals.items()) if finish else totals.values()
            partition_ids = [TaskContext.get().partitionId()] * len(totals)
            yield pa.record_batch(
                [partition_ids, list(totals), list(map(pickle.dumps, values))], _SUMS
            )

    return rows.mapInArrow(merge_partition, from_arrow_schema(_SUMS))
