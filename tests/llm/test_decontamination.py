"""Tests for decontamination on leaked, re-parameterised and similar questions (all synthetic)."""

import pytest

from sidewise.llm.decontamination import (
    find_leaks,
    mark_contaminated,
    drop_contaminated,
)
from sidewise.llm.queries import benchmark_contamination
from tests.llm.support import collect_by_id, documents, random_text, values
from tests.support import make_df, physical_plan, collect_sorted_rows

TEMPLATE = (
    "{0} buys {3} {5} of rice at the market and gives {4} {6} to {1}. "
    "How much of the rice does {2} have left for the long journey home?"
)
QUESTION = TEMPLATE.format("Ann", "Bob", "Ann", 12, 5, "kg", "kg")
ARITHMETIC_QUESTION = "17 + 25 + 31 + 42 + 58 + 63 + 77 + 89 + 94 = ?"
SHORT_QUESTION = "Why do cats purr loudly?"


@pytest.fixture
def benchmark():
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, ARITHMETIC_QUESTION),
        (3, SHORT_QUESTION),
        (4, None),
        (5, ""),
        (6, "the"),
    ]
    return make_df("item_id long, text string", *items)


def test_detects_copies_regardless_of_case_whitespace_and_position(benchmark):
    copies = [
        f"{random_text(0, 30_000)} {QUESTION} {random_text(1, 10)}",
        QUESTION.lower(),
        QUESTION.upper(),
        QUESTION.title(),
        QUESTION.replace(".", "").replace(" ", "\n  "),
        QUESTION.replace("market", "bazaar"),
        QUESTION[: QUESTION.index(" does")],
    ]
    marked_df = mark_contaminated(
        documents(*copies, f"So: {ARITHMETIC_QUESTION} {SHORT_QUESTION} Well."),
        benchmark,
    )
    assert values(marked_df, "item_ids") == [[1]] * len(copies) + [[2, 3]]
    assert not any(
        word in physical_plan(marked_df) for word in ("Python", "Arrow", "Pandas")
    )


def test_leak_requires_consistent_slot_substitution(benchmark):
    substitutions = [
        ("Raj", "Zoë", "Raj", "1,250.5", "seven", "pounds", "pounds"),
        ("Raj", "Zoë", "Kim", 9, 4, "tons", "tons"),
        ("Raj", "Raj", "Raj", 9, 4, "tons", "tons"),
        ("Raj", "Zoë", "Raj", 9, 4, "tons", "miles"),
    ]
    leaks_df = find_leaks(
        documents(*(TEMPLATE.format(*args) for args in substitutions)), benchmark
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "is_consistent", "is_leak") == [
        (0, True, True),
        (1, False, False),
        (2, False, False),
        (3, False, False),
    ]
    assert collect_sorted_rows(
        leaks_df.where("is_leak"), "coverage", "changed_slots"
    ) == [(1.0, 5)]


def test_detects_embedded_items_in_scripts_without_spaces():
    items = [
        "小明在市场买了一些大米，回家的路上他还剩下多少？",
        "ねこがスーパーのまえでのどをならすのはなぜですか。",
        "ทำไมแมวจึงชอบนอนกลางวันอยู่หน้าตลาด",
        "为什么Python里的列表可以修改？",
    ]
    benchmark = make_df("item_id long, text string", *enumerate(items))
    copies = [f"{item[-3:-1]}{item}{item[:2]}" for item in items]
    wrapped = f"{items[0][:5]}\n{items[0][5:]}"
    unrelated = "小明在市场遇见了朋友，他们一起回家。"
    marked_df = mark_contaminated(
        documents(*copies, items[0], wrapped, unrelated), benchmark
    )
    assert values(marked_df, "item_ids") == [[0], [1], [2], [3], [0], [0], []]


def test_keeps_clean_documents(benchmark):
    clean_texts = [
        "1 2 3 4 5 6 7 8 9 10 11 12",
        "Nothing at all did we have left for the long journey home, sadly.",
        "the",
        random_text(2, 200),
        "",
        None,
    ]
    assert (
        values(drop_contaminated(documents(*clean_texts, QUESTION), benchmark), "text")
        == clean_texts
    )


def test_empty_benchmark_flags_no_documents(benchmark):
    marked_df = mark_contaminated(documents(QUESTION), benchmark.limit(0))
    assert collect_sorted_rows(marked_df) == [(0, False, [], 0.0, False)]


def test_flags_corpus_documents_containing_benchmark_items(spark, corpus, corpus_texts):
    items = corpus.pandas("FROM benchmark").set_index("item_id").text
    rows = collect_by_id(benchmark_contamination(spark, corpus.path))
    for doc_id, text in corpus_texts.items():
        exact_match_ids = {item_id for item_id, item in items.items() if item in text}
        assert exact_match_ids <= set(rows[doc_id].item_ids)
        for item_id in rows[doc_id].item_ids:
            words = [word.strip(".,") for word in items[item_id].lower().split()]
            assert sum(word in text.lower() for word in words) >= 10
    assert 0 < sum(row.contaminated for row in rows.values()) < len(rows) / 10
