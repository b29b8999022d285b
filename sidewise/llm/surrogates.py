"""Pseudonymization of PII with realistic surrogates derived from a secret key.

Email addresses, phone, card, account and social security numbers, IP addresses, credentials and
personal names are detected and normalized to canonical entities. Each distinct entity maps to one
surrogate of the same type, gender and script across the corpus, preserving referential integrity.
No two entities share a surrogate, and no surrogate equals a real value in the corpus. At each
mention the surrogate is formatted like the original.

Surrogates are deterministic for a given key and set of entities, regardless of partitioning.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from sidewise.llm.batches import make_arrow_udf
from sidewise.llm.documents import ID, TEXT
from sidewise.llm.entities import MENTIONS_TYPE, find_mentions
from sidewise.llm.lookalikes import (
    ATTEMPTS_PER_LENGTH,
    generate_surrogate,
    format_surrogate,
)
from sidewise.llm.skew import join_salted
from sidewise.session import materialize

_ENTITY_KEY_COLUMNS = ["kind", "value"]
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_REWRITE_RESULT_TYPE = pa.struct({TEXT: pa.string(), "spans": _SPANS_TYPE})


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each row's ``doc_id``, rewritten ``text``, ``n_entities`` and surrogate ``spans``.

    Spans are code point offsets into the new text, with the end exclusive. Texts without PII,
    including null and empty ones, are returned unchanged and never shuffled. Rows are rewritten
    independently, so ids may be null or duplicated. The shared directory holds original values
    while the result is in use, and should be secured like the input.
    """
    scanned = docs.select(
        ID, TEXT, make_arrow_udf(find_mentions, MENTIONS_TYPE)(TEXT).alias("mentions")
    )
    is_clean = array_size("mentions") == 0
    # Exploding keeps the optimizer from running the detectors once to filter and once to project.
    nonempty_mentions = explode(when(~is_clean, array("mentions"))).alias("mentions")
    pii_docs = materialize(
        scanned.select(ID, TEXT, nonempty_mentions).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    mentions = materialize(pii_docs.select("row", inline("mentions")))
    edits = (
        join_salted(
            mentions,
            assign_surrogates(mentions, key),
            _ENTITY_KEY_COLUMNS,
            spread_by="row",
        )
        .groupBy("row")
        .agg(collect_list(struct("start", "end", "kind", "surrogate")).alias("edits"))
    )
    rewrite = make_arrow_udf(_rewrite_batch, _REWRITE_RESULT_TYPE)(
        TEXT, sort_array("edits")
    )
    rewritten = (
        pii_docs.join(edits, "row").select(ID, rewrite.alias("new")).select(ID, "new.*")
    )
    clean_docs = scanned.where(is_clean).select(
        ID, TEXT, array().cast(from_arrow_type(_SPANS_TYPE))
    )
    n_entities = array_size("spans").cast("long").alias("n_entities")
    return rewritten.union(clean_docs).select(ID, TEXT, n_entities, "spans")


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return the ``kind``, ``value`` and collision-free ``surrogate`` of each distinct entity.

    Keyed candidates are generated in rounds, with a growing number of attempts per round.
    Candidates equal to a real value or an assigned surrogate are rejected. Other collisions are
    resolved by lowest attempt number, then by entity sort order. Each entity takes the earliest
    candidate it wins, or retries in the next round.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    candidate_udf = make_arrow_udf(
        partial(_generate_surrogate_batch, key=key), pa.string()
    )
    mapping = (
        entities.select(*_ENTITY_KEY_COLUMNS)
        .distinct()
        .withColumn("surrogate", lit(None).cast("string"))
    )
    is_unassigned = col("surrogate").isNull()
    attempts = range(2)
    while True:
        attempt_col = explode(sequence(lit(attempts[0]), lit(attempts[-1]))).alias(
            "attempt"
        )
        candidates = mapping.where(is_unassigned).select(
            attempt_col, *_ENTITY_KEY_COLUMNS
        )
        candidates = candidates.withColumn(
            "wanted", candidate_udf("value", "kind", "attempt")
        )
        reserved_values = explode(array_compact(array("value", "surrogate")))
        accepted = (
            candidates.union(
                mapping.select(lit(-1), *_ENTITY_KEY_COLUMNS, reserved_values)
            )
            .groupBy("wanted")
            .agg(F.min(struct("attempt", *_ENTITY_KEY_COLUMNS)).alias("winner"))
            .where(col("winner.attempt") >= 0)
            .groupBy("winner.kind", "winner.value")
            .agg(min_by("wanted", "winner.attempt").alias("won"))
        )
        surrogate = coalesce("surrogate", "won").alias("surrogate")
        mapping = materialize(
            mapping.join(accepted, _ENTITY_KEY_COLUMNS, "left").select(
                *_ENTITY_KEY_COLUMNS, surrogate
            )
        )
        if mapping.where(is_unassigned).count() == 0:
            return mapping
        attempts = range(
            attempts.stop, attempts.stop + min(4 * len(attempts), ATTEMPTS_PER_LENGTH)
        )


def _generate_surrogate_batch(
    values: pa.Array, kinds: pa.Array, attempts: pa.Array, key: bytes
) -> pa.Array:
    rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
    return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())


def _rewrite_batch(texts: pa.Array, edits: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_rewrite, texts.to_pylist(), edits.to_pylist())), _REWRITE_RESULT_TYPE
    )


def _rewrite(text: str, edits: list[dict]) -> tuple[str, list[tuple]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, edits):
        replacement = format_surrogate(kind, surrogate, text[start:end])
        parts += [text[cursor:start], replacement]
        spans.append((kind, start + shift, start + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join(parts) + text[cursor:], spans
