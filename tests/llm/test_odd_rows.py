"""Tests for every operator and stage on nulls, duplicates, very long text, column name collisions and empty input."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES
from sidewise.llm.bpe import Tokenizer
from sidewise.llm.decontamination import mark_contaminated
from sidewise.llm.fingerprints import compare_versions
from sidewise.llm.jaccard import JaccardJoin
from sidewise.llm.language import fit_language_identifier
from sidewise.llm.licenses import scan_licenses
from sidewise.llm.line_dedup import dedup_lines
from sidewise.llm.quality import CoTraining
from sidewise.llm.secrets import scan_secrets
from sidewise.llm.surrogates import replace_entities
from sidewise.session import map_concurrently
from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_documents, random_text
from tests.support import assert_same_table, make_df

OPERATORS = {
    "surrogates": lambda docs: replace_entities(docs, b"key"),
    "language": lambda docs: fit_language_identifier(docs).identify(docs),
    "licenses": lambda docs: scan_licenses(docs).summary(),
    "secrets": scan_secrets,
    "bpe": lambda docs: Tokenizer.load(docs.sparkSession).encode(docs),
    "lines": dedup_lines,
    "leaks": lambda docs: mark_contaminated(
        docs,
        make_df(
            "item_id long, text string", (None, random_text("no id", 30)), (1, None)
        ),
    ),
    "fingerprints": lambda docs: compare_versions(docs, ["source"]),
    "jaccard": JaccardJoin().groups,
    "quality": lambda docs: CoTraining(rounds=1).score(
        docs,
        make_df("doc_id long, quality int", (4, 1), (4, 1), (5, 0), (1, 0), (None, 1)),
    ),
}
FILTER_STAGES = [name for name, _ in STAGES[:-1]]


@pytest.fixture(scope="module")
def results(spark, corpus):
    """Return the output of each operator and stage for edge-case input and for empty input."""
    steps = OPERATORS | {
        name: lambda docs, stage=stage: stage(spark, docs, corpus.path)
        for name, stage in STAGES
    }
    edge_case_df = make_edge_case_documents()

    def run_step(name: str):
        return [
            steps[name](docs).toArrow()
            for docs in (edge_case_df, edge_case_df.limit(0))
        ]

    return dict(zip(steps, map_concurrently(spark, run_step, steps, at_once=5)))


@pytest.mark.parametrize("name", [*OPERATORS, *dict(STAGES)])
def test_empty_input_returns_empty_result_with_same_columns(results, name):
    edge_case_result, empty_result = results[name]
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        edge_case_result.column_names,
    )


@pytest.mark.parametrize("name", [*OPERATORS, STAGES[-1][0]])
def test_returns_one_result_per_row_and_identical_results_for_duplicates(results, name):
    rows = results[name][0].to_pylist()
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    first, second = (row for row in rows if row["doc_id"] == 4)
    assert first == second


@pytest.mark.parametrize("name", FILTER_STAGES)
def test_filter_stages_pass_through_clean_rows_with_all_columns(results, name):
    is_prose = "doc_id IS NULL OR doc_id >= 4"
    expected = make_edge_case_documents().filter(
        is_prose if name == "language_id" else "true"
    )
    assert_same_table(results[name][0], expected.toArrow())


def test_null_id_rows_are_scanned_but_not_grouped(results):
    def get_null_id_row(name: str) -> dict:
        return next(
            row for row in results[name][0].to_pylist() if row["doc_id"] is None
        )

    assert get_null_id_row("leaks")["contaminated"]
    assert get_null_id_row("jaccard") == {
        "doc_id": None,
        "n_shingles": 26,
        "component_id": None,
    }
