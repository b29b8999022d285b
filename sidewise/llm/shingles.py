"""Per-document word shingle sets, globally ordered by ascending document frequency.

Computing document frequencies directly would shuffle one row per word, twice. Instead, documents
are hash-partitioned into blocks. Each block sends partial counts to the buckets that own its
shingles, as one packed row per bucket, and receives totals only for shared shingles. Counts are
pre-aggregated, so even a shingle in a third of all documents costs only a few bytes per block.

Shingles are represented by 64-bit hashes, reduced to a bucket and a 32-bit key for counting. A key
collision can only overestimate a shingle's frequency. It does so equally for all documents, so the
global order stays consistent.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from sidewise.llm.batches import (
    slice_by_bytes,
    build_byte_class_table,
    sizes_to_offsets,
    run_start_mask,
    tokenize,
)
from sidewise.llm.documents import ID, TEXT
from sidewise.session import estimate_core_count, materialize

BLOCK_BYTES = 8 << 20

_NON_WHITESPACE_BYTES = build_byte_class_table(set(range(256)) - set(b" \t\n\v\f\r"))
_NUM_ANCHORS = 4
_POSITION_FACTOR = 0x9E3779B97F4A7C13

_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_SETS_SCHEMA = pa.schema(
    {
        ID: pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "anchors": pa.list_(pa.int64()),
        "tokens": pa.list_(pa.int64()),
    }
)


def build_ordered_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and shingle set ``size``, materialized in the shared directory.

    A set that shares less than ``threshold_pct`` percent of its shingles with other rows cannot
    reach the similarity threshold, so its other columns are null. Otherwise, ``tokens`` holds the
    shared shingles in ascending order (unique ones would sort before them); ``digest`` is equal for
    identical sets; and ``anchors`` holds a few shingles that near duplicates are likely to share.
    Each task holds about ``block_bytes`` of text at a time.
    """
    (total_bytes,) = docs.select(F.sum(octet_length(TEXT))).first()
    num_partitions = max(
        (total_bytes or 0) // block_bytes + 1,
        2 * estimate_core_count(docs.sparkSession),
    )

    def assign_blocks() -> DataFrame:
        block_id = pmod(xxhash64(ID, TEXT), lit(num_partitions)).alias("block")
        return docs.select(
            block_id, col(ID).cast("long").alias(ID), col(TEXT).alias(TEXT)
        )

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, shingle_size, num_partitions)

    def order_shingles(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return _order_sets(
            block, shared_counts, shingle_size, num_partitions, threshold_pct
        )

    partial_counts = (
        assign_blocks()
        .groupBy("block")
        .applyInArrow(count_shingles, from_arrow_schema(_COUNTS_SCHEMA))
    )
    shared_counts = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_shared_counts, from_arrow_schema(_COUNTS_SCHEMA)
    )
    cogrouped = assign_blocks().groupBy("block").cogroup(shared_counts.groupBy("block"))
    sets = cogrouped.applyInArrow(order_shingles, from_arrow_schema(_SETS_SCHEMA))
    materialized = materialize(sets)
    # These shuffles are as large as the corpus, so they should not wait for garbage collection.
    sets.rdd.cleanShuffleDependencies(blocking=True)
    return materialized


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_size`` words yields a single shingle, and a text with no words yields none.
    """
    tokens = tokenize(texts, _NON_WHITESPACE_BYTES)
    hashes = np.append(tokens.hashes(), np.zeros(shingle_size, np.uint64))
    factors = np.cumprod(np.full(shingle_size, _POSITION_FACTOR, np.uint64))
    rolling_hashes = sum(
        hashes[i : len(hashes) - shingle_size + i] * factors[i]
        for i in range(shingle_size)
    )
    sets = []
    for start, stop in pairwise(tokens.offsets.tolist()):
        if 0 < stop - start < shingle_size:
            sets.append(np.array([hashes[start:stop] @ factors[: stop - start]]))
        else:
            sorted_hashes = np.sort(
                rolling_hashes[start : max(start, stop - shingle_size + 1)]
            )
            sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    return sets


def _shingle_block(block: pa.Table, shingle_size: int) -> list[np.ndarray]:
    slices = (
        texts[rows] for texts in block[TEXT].chunks for rows in slice_by_bytes(texts)
    )
    return [hashes for texts in slices for hashes in shingle_sets(texts, shingle_size)]


def _pack_bucket_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket into the upper 32 bits and its key into the lower 32 bits."""
    return (hashes >> 32) * np.uint64(num_buckets) >> 32 << 32 | hashes & 0xFFFFFFFF


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        *map(pa.py_buffer, [(4 * offsets).astype(np.int32), values.astype(np.uint32)]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack ``_COUNTS_SCHEMA`` rows into flat key and count arrays, plus each row's length."""
    unpack = partial(np.frombuffer, dtype=np.uint32)
    keys, counts = (
        unpack(b"".join(rows[name].to_pylist())) for name in ("keys", "counts")
    )
    return (
        keys.astype(np.uint64),
        counts,
        pc.binary_length(rows["keys"]).to_numpy() // 4,
    )


def _build_count_rows(
    block_ids: object, bucket_ids: object, *arrays: np.ndarray
) -> pa.Table:
    keys, counts, offsets = arrays
    rows = pa.table(
        [block_ids, bucket_ids, _packed(keys, offsets), _packed(counts, offsets)],
        _COUNTS_SCHEMA,
    )
    return rows.filter(np.diff(offsets) > 0)


def _count_block_shingles(
    block: pa.Table, shingle_size: int, num_buckets: int
) -> pa.Table:
    """Compute the document frequency of each distinct shingle within a block."""
    keys = np.sort(
        _pack_bucket_keys(
            np.concatenate(_shingle_block(block, shingle_size)), num_buckets
        )
    )
    starts = np.flatnonzero(run_start_mask(keys))
    distinct_keys = keys[starts]
    counts = np.diff(starts, append=len(keys))
    offsets = distinct_keys.searchsorted(
        np.arange(num_buckets + 1, dtype=np.uint64) << 32
    )
    block_ids = np.full(num_buckets, block["block"][0].as_py())
    return _build_count_rows(
        block_ids, np.arange(num_buckets), distinct_keys, counts, offsets
    )


def _aggregate_shared_counts(questions: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return the totals for each block's shared shingles."""
    keys, counts, sizes = _unpack_counts(questions)
    indexed_keys = np.sort(keys << 32 | np.arange(len(keys), dtype=np.uint64))
    sort_order = indexed_keys.astype(np.uint32)
    starts = np.flatnonzero(run_start_mask(indexed_keys >> 32))
    sums = np.add.reduceat(counts[sort_order], starts, dtype=np.int64).clip(max=2**31)
    totals = np.empty(len(keys), np.uint32)
    totals[sort_order] = np.repeat(sums, np.diff(starts, append=len(keys)))
    shared = np.flatnonzero(totals > 1)
    arrays = keys[shared], totals[shared], shared.searchsorted(sizes_to_offsets(sizes))
    return _build_count_rows(questions["block"], questions["bucket"], *arrays)


def _order_sets(
    block: pa.Table,
    shared_counts: pa.Table,
    shingle_size: int,
    num_buckets: int,
    threshold_pct: int,
) -> pa.Table:
    """Build ``_SETS_SCHEMA`` rows. A token is a shingle's log count, then its top 56 hash bits."""
    sets = _shingle_block(block, shingle_size)
    hashes = np.concatenate(sets)
    keys, counts, sizes = _unpack_counts(shared_counts)
    shared_keys = (
        np.repeat(shared_counts["bucket"].to_numpy().astype(np.uint64), sizes) << 32
        | keys
    )
    indices = (
        pc.index_in(_pack_bucket_keys(hashes, num_buckets), pa.array(shared_keys))
        .fill_null(-1)
        .to_numpy()
    )
    shared = np.flatnonzero(indices >= 0)
    log_counts = (4 * np.log2(counts)).astype(np.uint64)[indices[shared]]
    tokens = (log_counts << 56 | hashes[shared] >> 8).view(np.int64)
    offsets = shared.searchsorted(
        sizes_to_offsets([len(shingles) for shingles in sets])
    ).tolist()

    rows = []
    for doc_id, shingles, (start, stop) in zip(
        block[ID].to_pylist(), sets, pairwise(offsets)
    ):
        if stop == start or 100 * (stop - start) < threshold_pct * len(shingles):
            rows.append((doc_id, len(shingles), None, None, None))
            continue
        sorted_tokens = np.sort(tokens[start:stop])
        # Take the smallest hashes of the rarer half to skip shingles common to unrelated documents.
        anchors = np.sort(sorted_tokens[: len(sorted_tokens) // 2 + 1] << 8)[
            :_NUM_ANCHORS
        ]
        rows.append(
            (
                doc_id,
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                anchors,
                sorted_tokens,
            )
        )
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_SETS_SCHEMA)))
