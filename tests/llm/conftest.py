"""Fixtures for the sample corpus."""

from collections.abc import Callable

import pytest

from tests.support import Tables


@pytest.fixture(scope="session")
def corpus(tables_named: Callable[[str], Tables]) -> Tables:
    return tables_named("sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus: Tables) -> dict[int, str]:
    table = corpus.arrow(
        "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
    )
    return dict(zip(*(column.to_pylist() for column in table)))
