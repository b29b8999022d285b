"""Tests for the anti join that drops rows by key without shuffling the remaining rows."""

import pytest
from pyspark.sql.functions import col

from sidewise.llm.documents import document_key
from sidewise.llm.skew import anti_join_keys
from sidewise.session import overridden
from tests.support import make_df, physical_plan, collect_sorted_rows

NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_preserves_null_keys_and_columns_with_colliding_names(max_broadcast_rows):
    schema = "doc_id long, key string, row int, sieve int, `is.suspect` int"
    expected_rows = [(None, "a", 1, 2, 3), (2, None, 4, 5, 6), (2, None, 4, 5, 6)]
    df = make_df(schema, *expected_rows, (1, "b", 0, 0, 0), (1, "c", 0, 0, 0))
    excluded_keys = make_df("id long", 1, 1, 7, None)
    result = anti_join_keys(df, col("doc_id"), excluded_keys, max_broadcast_rows)
    assert result.columns == df.columns
    assert collect_sorted_rows(result) == collect_sorted_rows(
        make_df(schema, *expected_rows)
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_drops_null_id_document_by_document_key(max_broadcast_rows):
    docs = make_df("doc_id long, text string", (None, "goes"), (None, "stays"))
    excluded_keys = docs.filter("text = 'goes'").select(document_key())
    result = anti_join_keys(docs, document_key(), excluded_keys, max_broadcast_rows)
    assert collect_sorted_rows(result) == [(None, "stays")]


def test_small_key_set_avoids_shuffle(spark):
    with overridden(spark, NO_AUTOMATIC_BROADCASTS):
        result = anti_join_keys(spark.range(1000), col("id"), spark.range(0, 1000, 2))
        assert "hashpartitioning" not in physical_plan(result)


def test_large_key_set_uses_prefilter_then_exact_anti_join(spark):
    result = anti_join_keys(spark.range(1000), col("id"), spark.range(0, 1000, 2), 499)
    plan = physical_plan(result)
    assert "SortMergeJoin LeftAnti" in plan
    assert "bit_or" in plan
    assert collect_sorted_rows(result) == [(n,) for n in range(1, 1000, 2)]
