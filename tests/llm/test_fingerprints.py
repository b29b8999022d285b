"""Tests for the multiset hash's algebraic properties and similarity estimate."""

import pytest
from pyspark.sql.functions import col

from sidewise.llm.fingerprints import (
    compare_versions,
    fingerprint,
    group_duplicate_documents,
    likeness,
    update_fingerprint,
)
from tests.llm.support import collect_by_id, documents, values
from tests.support import make_df, physical_plan


def make_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {number}" for number in range(start, stop))


def test_grouping_ignores_order_and_blank_lines_but_not_repeated_lines():
    texts = ["a\nb", " b \r\n\na", "a\nb\nb", "a b", None, "", " \n"]
    groups = collect_by_id(group_duplicate_documents(documents(*texts))).values()
    assert [row.group_id for row in groups] == [0, 0, 2, 3, 4, 4, 4]
    assert [row.group_size for row in groups] == [2, 2, 1, 1, 3, 3, 3]


def test_update_fingerprint_applies_paragraph_inserts_and_deletes():
    changes_df = make_df(
        "doc_id int, text string, comes string, goes string, afterwards string",
        (0, "a\nb\nb", "c", "b", "c\nb\na"),
        (1, None, "a", None, "a"),
        (2, "a", None, "a", ""),
        (
            3,
            make_paragraphs(5, 9000),
            make_paragraphs(0, 5),
            make_paragraphs(4000, 9000),
            make_paragraphs(0, 4000),
        ),
    )
    matches_expected = update_fingerprint(
        fingerprint(), "comes", "goes"
    ) == fingerprint("afterwards")
    assert (
        values(changes_df.withColumn("is_right", matches_expected), "is_right")
        == [True] * 4
    )


def test_incremental_fingerprints_match_recomputed_and_estimate_jaccard_similarity():
    shifts = [0, 10, 30, 60, 100]
    versions = [
        (shift, make_paragraphs(0, 100), make_paragraphs(shift, shift + 100))
        for shift in shifts
    ]
    versions += [(101, None, ""), (102, "a", None)]
    docs_df = make_df("doc_id int, text string, other string", *versions)
    comparison_df = compare_versions(docs_df, ["other"], keep=["other"])
    assert physical_plan(comparison_df).count(") ArrowEvalPython") == 1
    checks_df = comparison_df.withColumns(
        {
            "is_fresh": col("other_fingerprint") == fingerprint("other"),
            "again": likeness("fingerprint", "other_fingerprint"),
        }
    )
    rows = collect_by_id(checks_df)
    assert all(row.is_fresh and row.again == row.near_other for row in rows.values())
    assert [rows[doc_id].near_other for doc_id in (0, 101, 102)] == [1, 1, 0]
    for shift in shifts:
        assert rows[shift].near_other == pytest.approx(
            (100 - shift) / (100 + shift), abs=0.15
        )
