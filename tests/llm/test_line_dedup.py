"""Tests for chunk boundaries and line-level deduplication."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from sidewise.llm import line_dedup
from sidewise.llm.line_dedup import dedup_lines, find_line_chunks, drop_duplicate_chunks
from sidewise.llm.queries import deduplicated_lines
from tests.llm.support import documents, random_text, values
from tests.support import physical_plan, collect_sorted_rows


def lines(seed: object, count: int) -> str:
    return "\n".join(random_text((seed, i), 8) for i in range(count))


def test_keeps_first_occurrence_and_removes_duplicates_at_any_offset():
    passage = lines("passage", 7)
    contexts = [(lines((n, "before"), n + 1), lines((n, "after"), 2)) for n in range(6)]
    texts = [f"{before}\n{passage}\n{after}" for before, after in contexts]
    result = dedup_lines(documents(*texts))
    assert values(result, "text") == [texts[0], *map("\n".join, contexts[1:])]
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_insertion_changes_only_nearby_chunk_boundaries():
    original = lines("long", 90).split("\n")
    inserted = lines("extra", 1)
    docs = documents(
        "\n".join(original),
        "\n".join([*original[:40], inserted, *original[40:]]),
        inserted,
    )
    chunks = collect_sorted_rows(find_line_chunks(docs), "doc.doc_id", "first", "last")
    before = {first for doc_id, first, _ in chunks if doc_id == 0}
    after = {first - (first > 40) for doc_id, first, _ in chunks if doc_id == 1}
    assert 20 < len(before) < 40
    assert all(abs(boundary - 40) <= 2 for boundary in before ^ after)
    assert all(last > first for doc_id, first, last in chunks if doc_id < 2)


def test_keeps_short_single_and_trivial_lines_but_removes_long_duplicates():
    shared = [
        random_text("header", 12),
        "Yes.\nNo.",
        f"\n{random_text('spaced', 12)}\n",
        random_text("long", 51),
    ]
    texts = [
        "\n".join(f"{lines((n, part), 1)}\n{part}" for part in shared) for n in range(2)
    ]
    assert values(dedup_lines(documents(*texts)), "removed_lines") == [[], [10]]


def test_removes_long_duplicate_line_next_to_frequent_header():
    header = random_text("header", 6)
    long_line = random_text("long", 51)
    short_line = random_text("short", 50)
    texts_with_header = [
        f"{header}\n{line}"
        for line in (lines(0, 1), lines(1, 1), long_line, short_line)
    ]
    result = dedup_lines(documents(long_line, short_line, *texts_with_header))
    assert values(result, "removed_lines") == [[], [], [], [], [1], []]


def test_removes_long_duplicate_line_when_source_document_is_duplicated():
    long_line = random_text("long", 51)
    source_text, quoting_text = (
        f"{lines((n, 'before'), 2)}\n{long_line}\n{lines(n, 2)}" for n in range(2)
    )
    result = dedup_lines(documents(source_text, source_text, quoting_text))
    assert values(result, "removed_lines") == [[], [0, 1, 2, 3, 4], [2]]


def test_removes_duplicates_within_document_and_drops_emptied_documents():
    duplicate_chunk = lines("refrain", 2)
    unique_line = lines("verse", 1)
    deduped_df = drop_duplicate_chunks(
        documents(
            f"{duplicate_chunk}\n{unique_line}\n{duplicate_chunk}",
            duplicate_chunk,
            None,
            "",
        )
    )
    expected_text = f"{duplicate_chunk}\n{unique_line}"
    expected = [(0, expected_text, len(expected_text)), (2, None, 0), (3, "", 0)]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_chars") == expected


def test_hash_collisions_do_not_remove_distinct_chunks(monkeypatch):
    monkeypatch.setattr(line_dedup.F, "xxhash64", lambda *_: lit(0).cast("long"))
    docs = documents(lines("a", 4), lines("b", 4), lines("a", 4))
    assert values(dedup_lines(docs), "removed_lines") == [[], [], [0, 1, 2, 3]]


def test_removed_chunks_match_sequential_reference():
    rng = random.Random(0)
    blocks = [lines(n, rng.randint(1, 9)) for n in range(25)]
    texts = ["\n".join(rng.choices(blocks, k=4)) for _ in range(30)]
    docs = documents(*texts).repartition(5)
    seen, expected = set(), [[] for _ in texts]
    for doc_id, first, last in collect_sorted_rows(
        find_line_chunks(docs), "doc.doc_id", "first", "last"
    ):
        chunk = tuple(texts[doc_id].split("\n")[first : last + 1])
        if chunk in seen and len(chunk) > 1:
            expected[doc_id] += range(first, last + 1)
        seen.add(chunk)
    assert values(dedup_lines(docs), "removed_lines") == expected


def test_corpus_dedup_preserves_distinct_lines_and_removes_long_duplicates(
    spark, corpus, corpus_texts
):
    deduped_texts = values(deduplicated_lines(spark, corpus.path), "text")
    line_sets = [
        {*"\n".join(texts).split("\n"), ""}
        for texts in (deduped_texts, corpus_texts.values())
    ]
    assert line_sets[0] == line_sets[1]
    assert (
        max(Counter(text for text in deduped_texts if len(text.split()) > 100).values())
        == 1
    )
