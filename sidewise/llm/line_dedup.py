"""Removal of repeated passages by content-defined chunks of lines, in built-in functions only.

1. Every line is hashed. A line that the corpus holds once cannot be in a repeated chunk, so it is
   left alone, and only the runs of lines between such lines are chunked.
2. A hash rolls over the line hashes of a run, and the run is cut wherever it is lower than just
   before and just after. A cut depends on four lines only, so it falls in the same place wherever
   a passage is shifted to. Chunks have three lines on average, and a cut never leaves just one.
3. Chunks are grouped by their bytes, not by a hash, so nothing goes on the word of a collision.
   The first of a group, by ``doc_id`` and then by line, stays, and the others are removed.
4. A line that is a passage by itself is also grouped alone, whatever chunk it lies in, so its later
   copies go even where their neighbours differ. Its first copy is never in a chunk that goes.

A line or chunk in a third of all documents does no harm: both are only ever aggregated, in each
task first, and every join is on the document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline_outer,
    lag,
    lead,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sidewise.functions.arrays import constant_array
from sidewise.llm.documents import ID, TEXT, document_key
from sidewise.session import materialize

MIN_CHUNK_CHARS = 40
PASSAGE_WORDS = 50

_MULTILINE_PATTERN = r"\S[^\S\n]*+\n\s*+\S"


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHUNK_CHARS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Every row's ``doc_id``, remaining ``text``, ``n_lines`` and ``removed_lines`` (from 0).

    A chunk is removed only if it has ``min_chars`` characters on two or more lines that are not
    blank, or more than ``passage_words`` words. A line of that many words, like a passage that was
    not wrapped, is removed wherever it is repeated. Lines end at a line feed. Repeats within one
    document count as well.

    A null text stays null and has no lines. Rows equal in id and text are one document, and each
    gets its result. A null id comes before all others, and different texts under one id are
    ordered by their hashes.
    """
    return _deduplicate_chunks(docs, min_chars, passage_words).select(
        f"doc.{ID}", TEXT, "n_lines", "removed_lines"
    )


def drop_duplicate_chunks(
    docs: DataFrame,
    min_chars: int = MIN_CHUNK_CHARS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """The documents after ``dedup_lines``, with all of their own columns.

    A document that loses every line goes. ``n_chars``, if there is one, follows a changed text.
    """
    removed = array_size("removed_lines")

    def restored(name: str) -> Column:
        before = col("row")[name]
        if name.lower() == "n_chars":
            length = F.length(TEXT).cast(docs.schema[name].dataType)
            return when(removed > 0, length).otherwise(before)
        return col(TEXT) if name.lower() == TEXT else before

    return (
        _deduplicate_chunks(docs, min_chars, passage_words)
        .filter((removed == 0) | (removed < col("n_lines")))
        .select(*(restored(name).alias(name) for name in docs.columns))
    )


def find_line_chunks(docs: DataFrame) -> DataFrame:
    """The ``first`` and ``last`` line of every chunk of every ``doc``."""
    in_doc = Window.partitionBy("doc").orderBy("line")
    in_run = Window.partitionBy("doc", "run").orderBy("line")
    earlier = lag("hash").over(in_run)
    rotated = shiftleft(earlier, 1).bitwiseOR(shiftrightunsigned(earlier, 63))
    rolling = col("rolling")
    is_cut = (rolling < lag(rolling).over(in_run)) & (
        rolling < lead(rolling).over(in_run)
    )
    return (
        _find_duplicate_lines(docs)
        .withColumn("run", col("line") - row_number().over(in_doc))
        .withColumn("rolling", rotated.bitwiseXOR(col("hash")))
        .withColumn("chunk", count_if(is_cut).over(in_run))
        .groupBy("doc", "run", "chunk")
        .agg(F.min("line").alias("first"), F.max("line").alias("last"))
        .select("doc", "first", "last")
    )


def _find_duplicate_lines(docs: DataFrame) -> DataFrame:
    """``doc``, ``line`` and ``hash`` of the lines whose hash occurs in more than one place."""
    hashes = transform(split(TEXT, "\n"), lambda line: xxhash64(line))
    hashed = materialize(
        docs.filter(col(TEXT).isNotNull())
        .select(document_key().alias("doc"), hashes.alias("hashes"))
        .dropDuplicates(["doc"])
    )
    single = (
        hashed.select("doc.*", posexplode("hashes").alias("line", "hash"))
        .groupBy("hash")
        .agg(
            count("*").alias("places"),
            *(F.min(c).alias(c) for c in (ID, "text_hash", "line")),
        )
        .filter(col("places") == 1)
        .groupBy(struct(ID, "text_hash").alias("doc"))
        .agg(collect_list("line").alias("single"))
    )
    repeated = array_except(_line_numbers("hashes"), _coalesce_to_empty_array("single"))
    return (
        hashed.join(single, "doc", "left")
        .select("doc", "hashes", explode(repeated).alias("line"))
        .select("doc", "line", col("hashes")[col("line")].alias("hash"))
    )


def _deduplicate_chunks(
    docs: DataFrame, min_chars: int, passage_words: int
) -> DataFrame:
    """``doc``, the original ``row``, and the columns of ``dedup_lines``."""
    rows = docs.select(
        document_key().alias("doc"), col(TEXT).alias(TEXT), struct("*").alias("row")
    )
    ranges = (
        find_line_chunks(docs).groupBy("doc").agg(collect_list(struct("first", "last")))
    )
    lines = col("lines")

    def numbers(chunk: Column) -> Column:
        return sequence(chunk.first, chunk.last)

    def with_body(chunk: Column) -> Column:
        body = array_join(
            F.slice(lines, chunk.first + 1, chunk.last - chunk.first + 1), "\n"
        )
        return chunk.withField("body", body)

    def is_passage(body: Column) -> Column:
        has_room = octet_length(body) > 2 * passage_words
        return has_room & (regexp_count(body, lit(r"\S+")) > passage_words)

    def is_removable(chunk: Column) -> Column:
        is_multi_line = (F.length(chunk.body) >= min_chars) & chunk.body.rlike(
            _MULTILINE_PATTERN
        )
        return is_multi_line | is_passage(chunk.body)

    longer = F.filter("ranges", lambda chunk: chunk.last > chunk.first)
    passages = F.filter(
        flatten(transform(longer, numbers)), lambda n: is_passage(lines[n])
    )
    candidates = concat(
        F.filter(transform("ranges", with_body), is_removable),
        transform(passages, lambda n: _span(n, n).withField("body", lines[n])),
    )
    chunked = (
        rows.join(materialize(ranges.toDF("doc", "ranges")), "doc", "left")
        .withColumn("lines", explode(array(split(TEXT, "\n"))))
        .withColumn("chunks", candidates)
    )
    firsts = (
        chunked.select("doc", inline_outer("chunks"))
        .filter(col("body").isNotNull())
        .groupBy("body")
        .agg(F.min(struct("doc", "first", "last")).alias("kept"))
        .groupBy("kept.doc")
        .agg(collect_list(_packed(col("kept"))).alias("kept"))
    )
    later = array_except(transform("chunks", _packed), coalesce("kept", array()))
    repeats = transform(later, _unpack_span)
    removed = sort_array(
        array_distinct(_coalesce_to_empty_array(flatten(transform(repeats, numbers))))
    )
    left = transform(
        array_except(_line_numbers(lines), "removed_lines"), lambda n: lines[n]
    )
    text = coalesce(when(array_size("removed_lines") > 0, array_join(left, "\n")), TEXT)
    return (
        chunked.join(firsts, "doc", "left")
        .withColumn("removed_lines", removed)
        .withColumns({TEXT: text, "n_lines": coalesce(array_size(lines), lit(0))})
    )


def _span(first: Column, last: Column) -> Column:
    return struct(first.cast("int").alias("first"), last.cast("int").alias("last"))


def _packed(span: Column) -> Column:
    """A span as one number, because set operations on arrays of structs take quadratic time."""
    return shiftleft(span.first.cast("long"), 32) + span.last


def _unpack_span(number: Column) -> Column:
    return _span(shiftright(number, 32), number % (1 << 32))


def _line_numbers(per_line: Column | str) -> Column:
    return sequence(lit(0), array_size(per_line) - 1)


def _coalesce_to_empty_array(numbers: Column | str) -> Column:
    return coalesce(numbers, constant_array([], "int"))
