"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row doc score lang_pred prediction language lines chunks removed_lines key words tokens size
    block label start salt leaked surplus component_id token_ids mentions content metadata
""".split()


def documents(
    *texts: str | None, langs: Sequence[str | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = zip(texts, langs or ["en"] * len(texts))
    return make_df(
        DOCUMENT_SCHEMA,
        *(
            (doc_id, text, lang, "web", len(text or ""))
            for doc_id, (text, lang) in enumerate(rows)
        ),
    )


def random_text(
    seed: object, num_words: int, syllables: str = "ba ke li mo nu ra se ti vo wu"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \n\t ", "en", None, 4),
    (4, random_text("twice", 40), "en", "web", 1),
    (4, random_text("twice", 40), "en", "web", 1),
    (5, random_text("one id", 30), None, "web", 1),
    (5, random_text("two texts", 30), "en", "web", 1),
    (None, random_text("no id", 30), "en", "web", 1),
    (6, "\n".join(random_text(line, 100) for line in range(3500)), "en", "web", 1),
    (-(2**63), "\0 😀 é\r\n", "en", "web", 7),
]


def make_edge_case_documents() -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` plus the ``CONFLICTING_COLUMN_NAMES`` columns."""
    return make_df(DOCUMENT_SCHEMA, *EDGE_CASE_ROWS).withColumns(
        {n: lit(n) for n in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed and ordered by ``doc_id``, asserting that IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in sorted(rows, key=lambda row: row.doc_id)}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column] for row in collect_by_id(df).values()]
