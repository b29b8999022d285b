"""Licence scanning using an exact set-similarity join between text blocks and notice templates.

A block matches a template if it contains at least a given fraction of the template's distinct
words. Blocks are sliding windows of words with 50% overlap. The stride is at least the template
length, so every notice fits entirely within some block regardless of line wrapping.

The join follows PPJoin (Xiao, Wang, Lin and Yu, 2008). Words are ordered by ascending corpus
frequency, and three lossless filters prune candidates before the overlap is computed:

prefix      a block must contain a word from the template's prefix, since only a few may be missing
length      it must contain enough distinct words from the combined template vocabulary
positional  both the block and the template must have enough words after their first shared word

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
)

from sidewise.functions.arrays import constant_array
from sidewise.llm.batches import (
    Tokens,
    build_byte_class_table,
    make_arrow_udf,
    tokenize,
)
from sidewise.llm.documents import ID, TEXT
from sidewise.llm.license_templates import TEMPLATES, Template
from sidewise.session import materialize
from sidewise.sources.tables import create_local_dataframe

_WORD_BYTES = build_byte_class_table(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
_WORD_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "places": pa.list_(pa.int32()),
        "words": pa.list_(pa.int32()),
    }
)
_INDEX_SCHEMA = (
    "word int, rank int, following int, template int, label string, verbatim boolean, "
    "ranks array<int>, needed int, stride int, name array<int>"
)


@dataclass(frozen=True)
class LicenseScan:
    """The result of a licence scan.

    ``matches`` has one row per (block, template) pair that meets the threshold: ``doc_id``,
    ``template`` (its list index), ``label``, ``verbatim``, ``block_start`` and ``block_end``
    (zero-based word offsets, end exclusive), ``containment``, ``name_starts`` (positions of the
    template name's occurrences in the block) and ``is_named``. ``row`` is the join key to
    ``documents``.
    """

    documents: DataFrame
    matches: DataFrame

    def summary(self) -> DataFrame:
        """Return one row per input row, aggregating matches whose block contains the template name.

        ``phrase_starts`` lists the positions of verbatim phrases and ``phrase_labels`` their
        labels. ``labels`` also includes notice labels. ``score`` is the maximum containment, or 0
        if nothing matched.
        """

        def distinct_sorted(values: Column | str, element_type: str) -> Column:
            return coalesce(
                sort_array(array_distinct(values)), constant_array([], element_type)
            )

        matches_by_row = (
            self.matches.filter("is_named")
            .groupBy("row")
            .agg(
                collect_list(when(col("verbatim"), col("name_starts"))).alias("starts"),
                collect_set(when(col("verbatim"), col("label"))).alias("phrases"),
                collect_set("label").alias("labels"),
                F.max("containment").alias("score"),
            )
        )
        return self.documents.join(matches_by_row, "row", "left").select(
            ID,
            "n_words",
            distinct_sorted(flatten("starts"), "int").alias("phrase_starts"),
            distinct_sorted("phrases", "string").alias("phrase_labels"),
            distinct_sorted("labels", "string").alias("labels"),
            coalesce("score", lit(0.0)).alias("score"),
        )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> LicenseScan:
    """Match every text block against the templates. Verbatim templates require all their words.

    Texts are read once and filtered to the template vocabulary. The templates are broadcast, so
    only word counts and matches are shuffled. Rows are scanned independently, so ids may be null
    or duplicated. A null or empty text has no words and no matches. Ties in word frequency are
    broken by first occurrence in the templates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1")
    names = [
        template.text if template.verbatim else template.name for template in templates
    ]
    template_texts = pa.array(
        [*(template.text for template in templates), *names], pa.string()
    )
    template_tokens = tokenize(template_texts, _WORD_BYTES)

    match_udf = make_arrow_udf(
        partial(_match_vocabulary, vocabulary=template_tokens.vocabulary),
        _WORD_MATCHES_TYPE,
    )
    doc_tokens = docs.select(ID, match_udf(TEXT).alias("marks"))
    doc_tokens = materialize(
        doc_tokens.select(monotonically_increasing_id().alias("row"), ID, "marks.*")
    )

    ranks = _rank_words_by_frequency(doc_tokens, len(template_tokens.vocabulary))
    postings = _build_prefix_postings(templates, template_tokens, ranks, threshold)
    prefix_index = create_local_dataframe(docs.sparkSession, postings, _INDEX_SCHEMA)
    matches = _verify_candidates(
        _find_candidate_blocks(doc_tokens, prefix_index, ranks)
    )
    return LicenseScan(doc_tokens.select("row", ID, "n_words"), matches)


def _match_vocabulary(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Return each text's word count and the positions and ids of its in-vocabulary words."""
    tokens = tokenize(texts, _WORD_BYTES)
    word_ids = (
        pc.index_in(tokens.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[tokens.codes]
    )
    match_indices = np.flatnonzero(word_ids >= 0)
    offsets = match_indices.searchsorted(tokens.offsets)
    positions = match_indices - np.repeat(tokens.offsets[:-1], np.diff(offsets))
    fields = [
        pa.array(np.diff(tokens.offsets)),
        pa.ListArray.from_arrays(offsets, positions.astype(np.int32)),
        pa.ListArray.from_arrays(offsets, word_ids[match_indices]),
    ]
    return pa.StructArray.from_arrays(fields, fields=list(_WORD_MATCHES_TYPE))


def _rank_words_by_frequency(doc_tokens: DataFrame, vocabulary_size: int) -> list[int]:
    """Return the rank of each template word by ascending corpus frequency."""
    counts = np.zeros(vocabulary_size, np.int64)
    word_counts = (
        doc_tokens.select(explode("words").alias("word")).groupBy("word").count()
    )
    for word, count in word_counts.collect():
        counts[word] = count
    return counts.argsort(kind="stable").argsort().tolist()


def _build_prefix_postings(
    templates: Sequence[Template],
    template_tokens: Tokens,
    ranks: Sequence[int],
    threshold: float,
) -> list[tuple]:
    """Build one ``_INDEX_SCHEMA`` row for each word in each template's prefix."""
    encoded_texts = [
        words.tolist()
        for words in np.split(template_tokens.codes, template_tokens.offsets[1:-1])
    ]
    postings = []
    for template_id, template in enumerate(templates):
        words, name = (
            encoded_texts[template_id],
            encoded_texts[len(templates) + template_id],
        )
        sorted_words = sorted(set(words), key=ranks.__getitem__)
        min_containment = 1 if template.verbatim else Fraction(str(threshold))
        min_overlap = math.ceil(min_containment * len(sorted_words))
        stride = math.ceil(len(words) / min_containment)
        metadata = (
            template_id,
            template.label,
            template.verbatim,
            [ranks[word] for word in sorted_words],
        )
        postings += [
            (
                word,
                ranks[word],
                len(sorted_words) - position - 1,
                *metadata,
                min_overlap,
                stride,
                name,
            )
            for position, word in enumerate(
                sorted_words[: len(sorted_words) - min_overlap + 1]
            )
        ]
    return postings


def _find_candidate_blocks(
    doc_tokens: DataFrame, prefix_index: DataFrame, ranks: Sequence[int]
) -> DataFrame:
    """Apply the prefix filter: return the two blocks covering each template prefix word."""
    stride = col("stride")
    block_size = 2 * stride

    def slice_around_hit(column: str) -> Column:
        return F.slice(
            column, greatest(col("mark") - block_size, lit(0)) + 1, 2 * block_size
        )

    hits = (
        doc_tokens.select("*", posexplode("words").alias("mark", "word"))
        .join(broadcast(prefix_index), "word")
        .withColumn("half", floor(col("places")[col("mark")] / stride))
        .withColumns(
            {"places": slice_around_hit("places"), "words": slice_around_hit("words")}
        )
    )
    block_indices = sequence(greatest(col("half") - 1, lit(0)), "half")
    start = col("block_start")
    rank_lookup = constant_array(ranks, "int")
    block_tokens = F.filter(
        arrays_zip("places", "words"),
        lambda token: token.places.between(start, start + block_size - 1),
    )
    sorted_ranks = sort_array(
        array_distinct(transform("inside", lambda token: rank_lookup[token.words]))
    )
    return (
        hits.withColumn("block", explode(block_indices))
        .withColumn("block_start", col("block") * stride)
        .withColumn("inside", block_tokens)
        .withColumn("ordered", sorted_ranks)
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Apply the length and positional filters, check exact overlap and locate the template name."""
    size = array_size("ordered")
    min_overlap = col("needed")
    block_tokens = col("inside")
    remaining = least(size - array_position("ordered", col("rank")), "following")
    overlap = array_size(array_intersect("ordered", "ranks"))

    def name_starts_at(first_token: Column, index: Column) -> Column:
        def matches_at_offset(word: Column, offset: Column) -> Column:
            token = get(block_tokens, index + offset)
            return token.words.eqNullSafe(word) & (
                token.places == first_token.places + offset
            )

        return (first_token.words == get("name", 0)) & array_min(
            transform("name", matches_at_offset)
        )

    return (
        candidates.filter(size >= min_overlap)
        .filter(1 + remaining >= min_overlap)
        .filter(overlap >= min_overlap)
        .withColumn("name_starts", F.filter(block_tokens, name_starts_at).places)
        .select(
            "row",
            ID,
            "template",
            "label",
            "verbatim",
            "block_start",
            least(col("block_start") + 2 * col("stride"), "n_words").alias("block_end"),
            (overlap / array_size("ranks")).alias("containment"),
            "name_starts",
            ((array_size("name") == 0) | (array_size("name_starts") > 0)).alias(
                "is_named"
            ),
        )
        .distinct()
    )
