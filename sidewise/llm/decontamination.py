"""Benchmark decontamination by template canonicalisation, in built-in functions only.

Numbers, units and names become typed slots, so "Ann buys 3 kg of rice" and "Raj buys ten pounds of
rice" have one template. Every window of words in the corpus is hashed in that form and joined with
the benchmark's windows. Windows that match at the same shift make up an alignment, whose slots must
be filled consistently: a value that recurs in the item is replaced by the same value each time, and
different names stay different. That tells a re-parameterised question from a look-alike.

Case, punctuation and spacing never matter. A name is any capitalised word. A window that is mostly
slots would match too much, so it is compared word for word. In scripts that are written without
spaces, such as Chinese, Japanese and Thai, each letter with its marks counts as a word.

The corpus's windows first pass a Bloom filter of bounded size, so however large the benchmark is,
little more than the matches is shuffled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sidewise.functions.arrays import constant_array
from sidewise.llm.documents import ID, TEXT, document_key
from sidewise.llm.skew import anti_join_keys
from sidewise.operators.joins import join_lookup, with_bloom_filter_flag
from sidewise.session import materialize

WINDOW_WORDS = 8
MIN_ITEM_WORDS = 4

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, money and others. Those spelt out also count with an "s".
UNIT_SYMBOLS = (
    "mm cm km ft mg kg lb lbs oz ml mph kph kb mb gb kwh usd eur $ € £ ¥ % °".split()
)
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot
    feet yard mile acre hectare milligram gram kilogram ton tonne ounce pound milliliter millilitre
    liter litre cup pint quart gallon second minute hour day week month year cent dollar euro yen
    rupee peso percent degree watt volt joule calorie byte
""".split()

_UNSPACED_SCRIPTS = """
    Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet
    Balinese Javanese
""".split()
# The kana length and voicing signs are letters of no one script.
_UNSPACED_CHAR_CLASS = (
    "".join(rf"\p{{Is{name}}}" for name in _UNSPACED_SCRIPTS)
    + r"\u30fc\uff70\uff9e\uff9f"
)
# No such script comes before U+0E00, which spares most letters the lookups.
_SPACED_WORD_PATTERN = rf"[[\p{{L}}\p{{M}}]&&[\x00-\u0dff[^{_UNSPACED_CHAR_CLASS}]]]+"
_TOKEN_PATTERN = rf"\p{{Nd}}+(?:[.,]\p{{Nd}}+){{0,8}}|{_SPACED_WORD_PATTERN}|\p{{L}}\p{{M}}*|[\p{{Sc}}%°]"
_NUMBER, _UNIT, _NAME = 1, 2, 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_words: int = 13,
    min_share: float = 0.6,
) -> DataFrame:
    """A row for each document and each item (``item_id``, ``text``) that share a template window.

    ``matched_words`` counts the item's words in consistent alignments or in windows that match word
    for word, and ``coverage`` is their share of the item. ``changed_slots`` counts the values that
    the best alignment replaces, and ``is_consistent`` says whether any alignment is. ``is_leak``
    holds from ``min_words`` words or a share of ``min_share``. ``doc`` is the document's identity.

    An item shorter than a window is matched whole, unless it has fewer than ``MIN_ITEM_WORDS``
    words. Null and empty texts match nothing. Repeated rows count once, on either side.
    """
    index = materialize(_index_items(benchmark, window))
    sizes = [size for (size,) in index.select(array_size("codes")).distinct().collect()]
    windows = _explode_windows(
        _canonicalize(docs.select(document_key().alias("doc"), TEXT)), sizes
    )
    windows = windows.select(
        "doc", "start", "key", _slice_window("words").alias("doc_words")
    )
    sieved = with_bloom_filter_flag(windows, index, "key", "may_match").filter(
        "may_match"
    )
    hits = join_lookup(sieved, index, ["key"])

    matched = col("matched_words")
    consistent = col("is_consistent")
    counted = collect_set(
        when(consistent, col("places")).otherwise(col("verbatim_places"))
    )
    return (
        _aggregate_alignments(hits)
        .groupBy("doc", "item")
        .agg(
            array_size(array_distinct(flatten(counted))).alias("matched_words"),
            F.max(struct(consistent, array_size("places"), "changed_slots")).alias(
                "best"
            ),
        )
        .withColumn("coverage", matched / col("item.n_words"))
        .select(
            "doc",
            f"doc.{ID}",
            "item.item_id",
            "matched_words",
            "coverage",
            "best.changed_slots",
            "best.is_consistent",
            ((matched >= min_words) | (col("coverage") >= min_share)).alias("is_leak"),
        )
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Every row's ``doc_id``, whether it is ``contaminated``, and by which ``item_ids``.

    ``coverage`` is the highest among those items, else 0, and ``reparameterised`` says whether any
    has changed slots. Ids may be null or repeat. The options are those of ``find_leaks``.
    """
    leaks = (
        find_leaks(docs, benchmark, **options)
        .filter("is_leak")
        .groupBy("doc")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.max("changed_slots").alias("changed_slots"),
        )
    )
    return (
        docs.select(document_key().alias("doc"))
        .join(leaks, "doc", "left")
        .select(
            f"doc.{ID}",
            col("coverage").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("coverage", lit(0.0)).alias("coverage"),
            coalesce(col("changed_slots") > 0, lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """The rows, unchanged, that leak no item. The options are those of ``find_leaks``."""
    leaks = find_leaks(docs, benchmark, **options).filter("is_leak")
    return anti_join_keys(docs, document_key(), leaks.select("doc"))


def _canonicalize(texts: DataFrame) -> DataFrame:
    """Add each text's ``words`` and its ``template``: each word's slot type or else its hash."""
    units = [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]

    def code(token: Column, word: Column) -> Column:
        return (
            when(word.isin(units), _UNIT)
            .when(word.isin(NUMBER_WORDS) | word.between("0", ":"), _NUMBER)
            .when((token != word) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), _NAME)
            .otherwise(xxhash64(word))
        )

    return (
        texts.withColumn("tokens", regexp_extract_all(TEXT, lit(_TOKEN_PATTERN), 0))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", code))
        .drop(TEXT, "tokens")
    )


def _explode_windows(canonical: DataFrame, sizes: Sequence[int] | Column) -> DataFrame:
    """A row for every window of each size, with its ``start`` and the ``key`` it is joined on."""
    sizes = sizes if isinstance(sizes, Column) else constant_array(sizes, "int")
    last_start = array_size("words") - col("size")
    literal_words = reduce(array_remove, (_NUMBER, _UNIT, _NAME), col("codes"))
    is_specific = 2 * array_size(literal_words) >= col("size") - 2
    key = when(is_specific, xxhash64("codes")).otherwise(col("verbatim_key"))
    return (
        canonical.withColumn("size", explode(sizes))
        .withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("codes", _slice_window("template"))
        .withColumn("verbatim_key", xxhash64(_slice_window("words")))
        .withColumn("key", key)
    )


def _slice_window(values: str) -> Column:
    return F.slice(values, col("start") + 1, col("size"))


def _index_items(benchmark: DataFrame, window: int) -> DataFrame:
    """The windows of all items, under every key that a copy of them may have.

    A copy in one case has no names, and one in title case has nothing else, so each window is
    also listed as it reads in lower case, and word for word.
    """
    readings = benchmark.select(
        "item_id",
        xxhash64(TEXT).alias("text_hash"),
        explode(array(TEXT, lower(TEXT))).alias("reading"),
    ).withColumnRenamed("reading", TEXT)
    n_words = array_size("words")
    size = when(n_words >= MIN_ITEM_WORDS, array(least(n_words, lit(window))))
    return (
        _explode_windows(_canonicalize(readings), size)
        .select(
            explode(array("key", "verbatim_key")).alias("key"),
            struct("item_id", "text_hash", n_words.alias("n_words")).alias("item"),
            col("start").alias("item_start"),
            _slice_window("words").alias("item_words"),
            "codes",
        )
        .distinct()
    )


def _aggregate_alignments(hits: DataFrame) -> DataFrame:
    """The words that a document and an item share at each shift, and how their slots are filled."""
    word = col("word")
    filling = struct(word.item_words.alias("old"), word.doc_words.alias("new"))

    def is_function(fillings: str, of: str) -> Column:
        return array_size(array_distinct(f"{fillings}.{of}")) == array_size(fillings)

    return (
        hits.select(
            "doc",
            "item",
            "item_start",
            (col("start") - col("item_start")).alias("shift"),
            (col("item_words") == col("doc_words")).alias("is_verbatim"),
            posexplode(arrays_zip("codes", "item_words", "doc_words")).alias(
                "step", "word"
            ),
        )
        .withColumn("place", col("item_start") + col("step"))
        .filter(
            word.codes.between(_NUMBER, _NAME) | (word.item_words == word.doc_words)
        )
        .groupBy("doc", "item", "shift")
        .agg(
            collect_set("place").alias("places"),
            collect_set(when(col("is_verbatim"), col("place"))).alias(
                "verbatim_places"
            ),
            collect_set(when(word.codes.between(_NUMBER, _NAME), filling)).alias(
                "slots"
            ),
            collect_set(when(word.codes == _NAME, filling)).alias("names"),
        )
        .withColumns(
            {
                "is_consistent": is_function("slots", of="old")
                & is_function("names", of="new"),
                "changed_slots": array_size(
                    F.filter("slots", lambda slot: slot.old != slot.new)
                ),
            }
        )
    )
