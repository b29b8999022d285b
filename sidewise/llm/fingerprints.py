"""Homomorphic multiset hashes of documents (Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo
2^16 in each lane. The fingerprint depends on paragraph counts but not order, and inserting or
deleting a paragraph takes a single addition or subtraction.

The first lanes are uniformly distributed, so the collision probability for different multisets is
negligible. The rest are +1 or -1, so their dot product estimates the number of shared paragraphs.

A paragraph is a line stripped of surrounding whitespace; blank lines are ignored. Null or empty
text has an all-zero fingerprint, and a null fingerprint is treated as zero.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, sha2, unhex

from sidewise.llm.batches import make_arrow_udf
from sidewise.llm.documents import ID, TEXT
from sidewise.llm.skew import join_salted
from sidewise.session import materialize

UNIFORM_LANES = 128
SIGN_LANES = 128

_LANE = np.dtype("<u2")
_DIGEST_BYTES = UNIFORM_LANES * _LANE.itemsize + SIGN_LANES // 8
_PARAGRAPH_BATCH_SIZE = 4096

_COMPARISON_TYPE = pa.struct(
    {
        "fingerprint": pa.binary(),
        "others": pa.list_(
            pa.struct({"fingerprint": pa.binary(), "likeness": pa.float64()})
        ),
    }
)


def fingerprint(text: Column | str = TEXT) -> Column:
    """Compute the binary fingerprint of a text column."""
    return update_fingerprint(lit(None).cast("binary"), inserted=text)


def update_fingerprint(
    stored: Column | str,
    inserted: Column | str | None = None,
    deleted: Column | str | None = None,
) -> Column:
    """Apply paragraph insertions and deletions to a fingerprint without needing the full text."""
    empty_text = lit("")
    changes = [empty_text if text is None else text for text in (inserted, deleted)]
    return make_arrow_udf(_update_fingerprint_batch, pa.binary())(*changes, stored)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs shared by two fingerprints (Tanimoto similarity).

    The estimate ranges from 0 to 1, is 1 for equal fingerprints, and has a standard deviation of
    about 0.05.
    """
    return make_arrow_udf(_compute_similarity_batch, pa.float64())(left, right)


def compare_versions(
    docs: DataFrame, versions: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Fingerprint ``text`` and compare it with each of the ``versions`` columns.

    Each version's fingerprint is derived from the text's by hashing only the changed paragraphs.
    Returns ``doc_id``, the ``keep`` columns, ``fingerprint``, and for each version
    ``<version>_fingerprint`` and ``near_<version>`` (its ``likeness`` to the text). Produces one
    row per input row without a shuffle, so IDs may be null or duplicated.
    """
    comparison = make_arrow_udf(_compare_versions_batch, _COMPARISON_TYPE)(
        TEXT, *versions
    )
    columns = {"fingerprint": comparison.fingerprint}
    for index, name in enumerate(versions):
        columns[f"{name}_fingerprint"] = comparison.others[index].fingerprint
        columns[f"near_{name}"] = comparison.others[index].likeness
    return docs.select(
        ID, *keep, *(column.alias(name) for name, column in columns.items())
    )


def group_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Group documents that contain the same paragraphs in any order.

    Returns ``doc_id``, ``group_id`` and ``group_size`` for each row. ``group_id`` is the minimum ID
    in the group, and is null only if all its IDs are null. Duplicate rows are counted individually.
    """
    hashed = materialize(
        docs.select(ID, unhex(sha2(fingerprint(), 256)).alias("digest"))
    )
    groups = hashed.groupBy("digest").agg(
        F.min(ID).alias("group_id"), count("*").alias("group_size")
    )
    return join_salted(hashed, groups, ["digest"], spread_by=ID).drop("digest")


def _count_paragraphs(text: str | None) -> Counter:
    return Counter(filter(None, map(str.strip, (text or "").split("\n"))))


def _diff_paragraph_counts(new: Counter, old: Counter) -> dict[str, int]:
    changed = {paragraph for paragraph, _ in new.items() ^ old.items()}
    return {paragraph: new[paragraph] - old[paragraph] for paragraph in changed}


def _hash_paragraphs(paragraphs: Iterable[str]) -> np.ndarray:
    digests = b"".join(
        hashlib.shake_128(p.encode()).digest(_DIGEST_BYTES) for p in paragraphs
    )
    hashes = np.frombuffer(digests, _LANE).reshape(-1, _DIGEST_BYTES // _LANE.itemsize)
    bits = np.unpackbits(hashes[:, UNIFORM_LANES:].view(np.uint8), axis=1)
    return np.concatenate(
        [hashes[:, :UNIFORM_LANES], 2 * bits.astype(_LANE) - 1], axis=1
    )


def _add_paragraph_vectors(lanes: np.ndarray, counts: Mapping[str, int]) -> np.ndarray:
    """Add each paragraph's hash vector, weighted by its count; negative counts subtract."""
    entries = iter(counts.items())
    while batch := dict(islice(entries, _PARAGRAPH_BATCH_SIZE)):
        lanes = lanes + np.array(list(batch.values())).astype(_LANE) @ _hash_paragraphs(
            batch
        )
    return lanes


def _decode_fingerprint(stored: bytes | None) -> np.ndarray:
    return (
        np.frombuffer(stored, _LANE)
        if stored
        else np.zeros(UNIFORM_LANES + SIGN_LANES, _LANE)
    )


def _tanimoto(left: np.ndarray, right: np.ndarray) -> float:
    a, b = (lanes[UNIFORM_LANES:].view("<i2").astype(float) for lanes in (left, right))
    intersection = a @ b
    union = a @ a + b @ b - intersection
    return max(intersection / union, 0.0) if union else 1.0


def _iter_rows(*columns: pa.Array) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in columns))


def _update_fingerprint_batch(
    inserted: pa.Array, deleted: pa.Array, stored: pa.Array
) -> pa.Array:
    fingerprints = [
        _add_paragraph_vectors(
            _decode_fingerprint(previous),
            _diff_paragraph_counts(
                _count_paragraphs(added), _count_paragraphs(removed)
            ),
        ).tobytes()
        for added, removed, previous in _iter_rows(inserted, deleted, stored)
    ]
    return pa.array(fingerprints, pa.binary())


def _compute_similarity_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(
        [
            _tanimoto(_decode_fingerprint(a), _decode_fingerprint(b))
            for a, b in _iter_rows(left, right)
        ],
        pa.float64(),
    )


def _compare_versions_batch(texts: pa.Array, *versions: pa.Array) -> pa.Array:
    comparisons = []
    for text, *version_texts in _iter_rows(texts, *versions):
        base_counts = _count_paragraphs(text)
        base_vector = _add_paragraph_vectors(_decode_fingerprint(None), base_counts)
        version_vectors = [
            _add_paragraph_vectors(
                base_vector,
                _diff_paragraph_counts(_count_paragraphs(version), base_counts),
            )
            for version in version_texts
        ]
        comparisons.append(
            (
                base_vector.tobytes(),
                [(v.tobytes(), _tanimoto(base_vector, v)) for v in version_vectors],
            )
        )
    return pa.array(comparisons, _COMPARISON_TYPE)
