"""Arrow functions over texts, run on slices small enough to keep a task's memory flat."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 21

ArrayFunction = Callable[..., pa.Array]


def make_arrow_udf(
    compute: ArrayFunction, returns: pa.DataType
) -> Callable[..., Column]:
    """Turn a function of Arrow arrays into one of columns.

    It is called on slices in which its first argument, a text or a list, has about
    ``SLICE_BYTES`` bytes or entries. A longer value is never cut.
    """

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for rows in slice_by_bytes(arrays[0]):
                yield compute(*(array[rows] for array in arrays))

    run.__name__ = getattr(compute, "func", compute).__name__.lstrip("_")
    return arrow_udf(run, from_arrow_type(returns))


def slice_by_bytes(values: pa.Array) -> Iterator[slice]:
    """Cut the rows of an array of texts or lists into stretches of about ``SLICE_BYTES``."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return slice_by_total_size(measure(values).fill_null(0).to_numpy(), SLICE_BYTES)


def slice_by_total_size(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Cut a sequence into stretches whose sizes, but for the last of each, fit within a total."""
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(run_start_mask(before // total)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Where each of some pieces starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each piece of an array; 0 for an empty piece."""
    filled = np.flatnonzero(np.diff(offsets))
    kind = np.result_type(values, np.int64)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), kind)
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=kind)
    return sums


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of some texts laid end to end, and their offsets. Null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def build_byte_class_table(*classes: Iterable[int]) -> bytes:
    """A translation table that numbers groups of bytes from 1, and gives all other bytes 0."""
    table = bytearray(256)
    for number, members in enumerate(classes, 1):
        for byte in members:
            table[byte] = number
    return bytes(table)


class Tokens(NamedTuple):
    """The tokens of some texts, end to end, each as its place in their joint vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every token."""
        distinct = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
            self.codes
        ]


def tokenize(texts: pa.Array, classes: bytes) -> Tokens:
    """Lower-case A-Z and take each longest run of bytes of one class, except class 0."""
    data, offsets = text_bytes(texts)
    kinds = np.frombuffer(data.translate(classes), np.uint8)
    is_bound = np.append(run_start_mask(kinds), True)
    is_bound[offsets] = True
    bounds = np.flatnonzero(is_bound)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data.lower())]
    runs = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    kept = np.flatnonzero(kinds[bounds[:-1]] > 0)
    encoded = runs.take(kept).dictionary_encode()
    firsts = bounds[kept].searchsorted(offsets)
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), firsts)
