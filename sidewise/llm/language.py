"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language is modelled by a suffix automaton built from a labelled sample. A document is greedily
parsed into the longest phrases that occur in that sample. Encoding a phrase takes an offset and a
length, so the phrase count weighted by that cost gives a code length that is comparable across
languages with different sample sizes. The language with the shortest code length is predicted.

Texts are lowercased before comparison, and each run of non-letters is collapsed to one space.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    substring,
    xxhash64,
)

from sidewise.llm.automata import PADDING, PhraseCounter, SuffixAutomaton
from sidewise.llm.batches import (
    make_arrow_udf,
    sizes_to_offsets,
    segment_sums,
    text_bytes,
)
from sidewise.llm.documents import ID, TEXT
from sidewise.sources.tables import collect_bounded, create_local_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Parsing restarts after this many bytes for every language. This lets all blocks be processed in
# lockstep regardless of text length, and ensures a phrase length fits in one byte.
BLOCK_BYTES = 256

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_ASCII_LETTER_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else _SPACE
    for byte in range(256)
)
_PASSAGE_CHARS = 512
# Oversample to compensate for the duplicates and non-letters removed from sampled passages.
_OVERSAMPLING_FACTOR = 4

_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "bits_per_byte": pa.float64(),
        "mean_match": pa.float64(),
    }
)


class LanguageModel(NamedTuple):
    """A language's suffix automaton, built from a training sample of ``size`` bytes."""

    name: str
    size: int
    automaton: SuffixAutomaton


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier holding one model per language, sorted by name."""

    languages: Sequence[LanguageModel]

    def predict(self, text: Column | str = TEXT) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``bits_per_byte`` and ``mean_match``.

        ``score`` is the predicted language's probability, derived from its code length relative to
        the other languages and a raw-byte baseline, so gibberish and unknown scripts score near 0.
        ``mean_match`` is that language's mean longest-match length in bytes. Ties are broken by
        name order. Text that is null or has no letters returns ``und`` with score 0 and null
        metrics, as does all text if no languages were fitted.
        """
        return make_arrow_udf(_CrossParser(self.languages).identify, _PREDICTION_TYPE)(
            text
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``predict`` fields per row. IDs may be null or duplicated."""
        return docs.select(ID, self.predict().alias("prediction")).select(
            ID, "prediction.*"
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

        Defaults to all fitted languages. If none were fitted, keeps every row containing a letter.
        """
        if not self.languages:
            return docs.filter(col(TEXT).rlike(_LETTER))
        allowed = (
            [language.name for language in self.languages]
            if languages is None
            else languages
        )
        prediction = self.predict()
        return docs.filter(
            prediction.lang_pred.isin(*allowed) & (prediction.score >= min_score)
        )


def fit_language_identifier(
    docs: DataFrame, label: str = "lang", sample_bytes: int = 65_536
) -> LanguageIdentifier:
    """Build a suffix automaton for each label from at most ``sample_bytes`` of its text.

    Distinct passages are hash-sampled uniformly across the label's documents, so the data per task
    is bounded regardless of how common the language is. Rows with a null label or no letters are
    ignored. Raises an error if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.select(
        ID, TEXT, col(label).cast("string").alias("language")
    ).filter(col("language").isNotNull() & col(TEXT).rlike(_LETTER))

    def build_automaton(passages: pa.Table) -> pa.Table:
        sorted_passages = passages.sort_by("draw")["passage"].combine_chunks()
        sample = b"".join(normalize(sorted_passages))[:sample_bytes]
        edges = np.stack(SuffixAutomaton.of(sample)).tobytes()
        name = passages["language"][:1]
        return pa.table({"language": name, "size": [len(sample)], "edges": [edges]})

    automata = (
        _sample_passages(labelled, _OVERSAMPLING_FACTOR * sample_bytes)
        .groupBy("language")
        .applyInArrow(build_automaton, "language string, size long, edges binary")
    )
    return LanguageIdentifier(
        [
            LanguageModel(
                name,
                size,
                SuffixAutomaton(*np.frombuffer(edges, np.int32).reshape(3, -1)),
            )
            for name, size, edges in sorted(automata.collect())
        ]
    )


def normalize(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, pad it with spaces and collapse each run of non-letters to one space."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    cleaned = pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\p{L}\p{M}]", " ")
    data, offsets = text_bytes(pc.binary_join_element_wise(" ", cleaned, " ", ""))
    symbols = np.frombuffer(data.translate(_ASCII_LETTER_TABLE), np.uint8)
    keep_mask = symbols != _SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    joined = symbols[keep_mask].tobytes()
    new_offsets = sizes_to_offsets(segment_sums(keep_mask, offsets)).tolist()
    return [joined[start:stop] for start, stop in zip(new_offsets, new_offsets[1:])]


def _sample_passages(labelled: DataFrame, n_chars: int) -> DataFrame:
    """Sample distinct passages totalling about ``n_chars`` characters per language.

    Each passage gets a pseudorandom sort key, ``draw``.
    """
    totals = labelled.groupBy("language").agg(F.sum(length(TEXT)).alias("chars"))
    target_chars = max(n_chars, 32 * _PASSAGE_CHARS)
    sampling_rates = create_local_dataframe(
        labelled.sparkSession,
        [
            (name, target_chars / n)
            for name, n in collect_bounded(totals, "languages", MAX_LANGUAGES)
        ],
        "language string, rate double",
    )
    starts = F.filter(
        sequence(lit(1), length(TEXT), lit(_PASSAGE_CHARS)),
        lambda start: xxhash64(ID, octet_length(TEXT), start) / 2.0**64 + 0.5
        < col("rate"),
    )
    return (
        labelled.join(broadcast(sampling_rates), "language")
        .select("language", TEXT, explode(starts).alias("start"))
        .select(
            "language", substring(TEXT, col("start"), _PASSAGE_CHARS).alias("passage")
        )
        .distinct()
        .withColumn("draw", xxhash64("passage"))
    )


class _CrossParser:
    """Scores texts within a task, caching lookup tables for only the first few languages."""

    _RESIDENT_TABLES = 8

    def __init__(self, languages: Sequence[LanguageModel]):
        self._languages = languages
        self._counters: dict[str, PhraseCounter] = {}

    def identify(self, texts: pa.Array) -> pa.Array:
        if not self._languages:
            return pa.array(
                [(UNDETERMINED, 0.0, None, None)] * len(texts), _PREDICTION_TYPE
            )
        normalized = normalize(texts)
        sizes = np.array([len(text) for text in normalized])
        phrase_counts = self._count_phrases(normalized, sizes)
        bits = phrase_counts * [
            math.log2(language.size * BLOCK_BYTES) for language in self._languages
        ]
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        bits_with_baseline = np.column_stack([bits, 8.0 * sizes])
        score = np.exp2(
            -np.logaddexp2.reduce(min_bits[:, None] - bits_with_baseline, axis=1)
        )

        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        is_undetermined = ~has_letter.to_numpy(zero_copy_only=False)
        names = pa.array([language.name for language in self._languages])
        fields = [
            pc.if_else(has_letter, names.take(best_idx), UNDETERMINED),
            pa.array(np.where(is_undetermined, 0.0, score)),
            pa.array(min_bits / sizes, mask=is_undetermined),
            pa.array(
                sizes / phrase_counts[np.arange(len(texts)), best_idx],
                mask=is_undetermined,
            ),
        ]
        return pa.StructArray.from_arrays(fields, fields=list(_PREDICTION_TYPE))

    def _count_phrases(self, texts: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """Return a matrix of phrase counts with one row per text and one column per language."""
        block_counts = -(-sizes // BLOCK_BYTES)
        padded = b"".join(
            text.ljust(n_blocks * BLOCK_BYTES, bytes([PADDING]))
            for text, n_blocks in zip(texts, block_counts.tolist())
        )
        blocks = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
        counts = [self._counter(language).count(blocks) for language in self._languages]
        return segment_sums(np.column_stack(counts), sizes_to_offsets(block_counts))

    def _counter(self, language: LanguageModel) -> PhraseCounter:
        counter = self._counters.get(language.name) or PhraseCounter(language.automaton)
        if len(self._counters) < self._RESIDENT_TABLES:
            self._counters[language.name] = counter
        return counter
