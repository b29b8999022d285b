"""Content and metadata views of a document, each represented as a set of hashed features."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, floor, lit, log2, pmod, xxhash64
from pyspark.sql.types import NumericType

from sidewise.llm.batches import (
    build_byte_class_table,
    make_arrow_udf,
    run_start_mask,
    segment_sums,
    text_bytes,
    tokenize,
)
from sidewise.llm.documents import ID, TEXT, text_or_empty

VIEWS = ("content", "metadata")
FEATURE_BITS = 20
TEXT_HASH = "text_hash"

_SYMBOLS = string.punctuation.encode()
_WORDS_AND_SYMBOLS = build_byte_class_table(
    set(range(33, 256)) - set(_SYMBOLS), _SYMBOLS
)
_PROSE_MARKS = b".,;:'\"()-?"
_LAYOUT_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_MARKS,
    "markup": bytes(set(_SYMBOLS) - set(_PROSE_MARKS)),
    "spaces": b" \t",
    "line_breaks": b"\n",
}
_LAYOUT_FEATURES = [*_LAYOUT_CLASSES, "redundancy"]
_TEXT_FEATURES_TYPE = pa.struct(
    {"content": pa.list_(pa.int32()), **dict.fromkeys(_LAYOUT_FEATURES, pa.float64())}
)


def build_document_views(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` (equal for duplicates) and ``VIEWS`` features.

    ``content`` holds the text's distinct words and runs of symbols. ``metadata`` uses no words from
    the text: it holds the values of ``metadata_cols`` and layout features, such as markup and line
    break ratios and compressibility. Numeric values are binned on a log scale. Nulls form their own
    category, and a null text is treated as empty.
    """
    text_features = make_arrow_udf(_extract_text_features, _TEXT_FEATURES_TYPE)(TEXT)

    def log_bin(value: Column) -> Column:
        return floor(2 * log2(1 + F.abs(value.cast("double"))))

    features = {
        f"layout {name}": log_bin(100 * text_features[name])
        for name in _LAYOUT_FEATURES
    }
    for name in metadata_cols:
        is_numeric = isinstance(docs.select(name).schema[0].dataType, NumericType)
        features[name] = log_bin(F.col(name)) if is_numeric else F.col(name)
    hashes = [
        pmod(F.hash(lit(name), col), 1 << FEATURE_BITS)
        for name, col in features.items()
    ]
    return docs.select(
        ID,
        xxhash64(text_or_empty()).alias(TEXT_HASH),
        text_features.content.alias("content"),
        array(*hashes).alias("metadata"),
    )


def _extract_text_features(texts: pa.Array) -> pa.Array:
    tokens = tokenize(texts, _WORDS_AND_SYMBOLS)
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << FEATURE_BITS
    token_prefixes = np.repeat(row_prefixes[:-1], np.diff(tokens.offsets))
    keys = np.sort(token_prefixes | tokens.hashes() >> (64 - FEATURE_BITS))
    keys = keys[run_start_mask(keys)]
    features = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
    content = pa.ListArray.from_arrays(keys.searchsorted(row_prefixes), features)

    data, offsets = text_bytes(texts)
    byte_classes = np.frombuffer(
        data.translate(build_byte_class_table(*_LAYOUT_CLASSES.values())), np.uint8
    )
    counts = [
        segment_sums(byte_classes == i + 1, offsets)
        for i in range(len(_LAYOUT_CLASSES))
    ]
    codec = pa.Codec("lz4_raw")
    compressed_sizes = [
        codec.compress(data[start:stop]).size
        for start, stop in zip(offsets, offsets[1:])
    ]
    sizes = np.diff(offsets)
    ratios = np.array([*counts, np.maximum(sizes - compressed_sizes, 0)]) / np.maximum(
        sizes, 1
    )
    return pa.StructArray.from_arrays(
        [content, *map(pa.array, ratios)], fields=list(_TEXT_FEATURES_TYPE)
    )
