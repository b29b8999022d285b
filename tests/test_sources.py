"""Tests for stored tables, upserts, bounded collection and CSV export loading."""

from datetime import datetime

import pytest
from sidewise.operators.upserts import UpsertTable
from sidewise.schema import MATCH_KEY, PROBABILITY_COLUMN
from sidewise.sources.exports import load_exports
from sidewise.sources.stored import StoredTable
from sidewise.sources.tables import collect_bounded
from tests.support import make_failing_df, make_df, physical_plan, collect_sorted_rows

NOON = datetime(2024, 3, 1, 12)
PREDICTIONS_SCHEMA = f"{MATCH_KEY} string, {PROBABILITY_COLUMN} double"


def test_collect_bounded_raises_when_limit_exceeded(spark):
    with pytest.raises(ValueError, match="more than 5 heroes"):
        collect_bounded(spark.range(6), "heroes", limit=5)


def test_read_returns_latest_replacement_and_new_batches(folder):
    table = StoredTable(folder)
    table.append(make_df("n int", 1), "early")
    table.replace(make_df("n int", 2))
    for batch_id in ("a/b c", "a/b c", "early"):
        table.append(make_df("n int", 3), batch_id)
    assert collect_sorted_rows(table.read()) == [(2,), (3,)]


def test_failed_append_leaves_table_unchanged(folder):
    table = StoredTable(folder)
    table.replace(make_df("n int", 1))
    with pytest.raises(Exception, match="stopped"):
        table.append(make_failing_df(make_df("n int", 2, 3)), 0)
    assert collect_sorted_rows(table.read()) == [(1,)]
    table.append(make_df("n int", 2, 3), 0)
    assert collect_sorted_rows(table.read()) == [(1,), (2,), (3,)]


def test_reading_unwritten_table_requires_schema(folder):
    assert StoredTable(folder, "n int").read().count() == 0
    with pytest.raises(FileNotFoundError):
        StoredTable(folder).read()


def test_upsert_keeps_highest_version_across_compaction(folder):
    upsert_table = UpsertTable(StoredTable(folder), ["id"], ["version"], max_segments=2)
    for batch_id, row in enumerate([("a", 5), ("b", 1), ("b", 2), ("a", 4)]):
        upsert_table.upsert(make_df("id string, version int", row), batch_id)
    assert len(upsert_table.table.segments()) == 2
    assert collect_sorted_rows(upsert_table.read()) == [("a", 5), ("b", 2)]


def test_single_batch_is_deduplicated_on_write_and_read_without_shuffle(folder):
    upsert_table = UpsertTable(StoredTable(folder), ["id"], ["version"])
    upsert_table.upsert(
        make_df("id string, version int", ("a", 1), ("a", 2), ("a", 2)), 0
    )
    assert (
        collect_sorted_rows(upsert_table.table.read())
        == collect_sorted_rows(upsert_table.read())
        == [("a", 2)]
    )
    assert "Exchange" not in physical_plan(upsert_table.read())


def test_compaction_does_not_rewrite_large_base_segment(spark, folder):
    upsert_table = UpsertTable(StoredTable(folder), ["id"], ["version"], max_segments=3)
    upsert_table.upsert(spark.range(20_000).selectExpr("id", "1 AS version"), "bulk")
    (base_segment,) = upsert_table.table.segments()
    for version in (0, 3, 2):
        upsert_table.upsert(make_df("id bigint, version int", (7, version)), version)
    assert upsert_table.table.segments()[:-1] == [base_segment]
    assert collect_sorted_rows(upsert_table.read().groupBy("version").count()) == [
        (1, 19_999),
        (3, 1),
    ]


def test_load_exports_derives_schema_from_csv_headers(folder, tmp_path):
    with pytest.raises(FileNotFoundError, match="train_features.csv"):
        load_exports(folder)
    (tmp_path / "train_features.csv").write_text(
        f"r1_stuns,{MATCH_KEY},chat_len\n1,007,2\n3,b,\n4,c,5\n"
    )
    (tmp_path / "train_targets.csv").write_text(
        f"{MATCH_KEY},radiant_win\n007,True\n007,True\nb,\nz,\n"
    )
    (tmp_path / "test_features.csv").write_text(f"{MATCH_KEY},d5_gold\nt,9\n")
    exports = load_exports(folder)
    assert collect_sorted_rows(exports.train) == [
        ("007", True, 1.0, 2),
        ("b", None, 3.0, None),
    ]
    assert exports.train.dtypes[2:] == [("r1_stuns", "double"), ("chat_len", "bigint")]
    assert (exports.test.dtypes[1], collect_sorted_rows(exports.test)) == (
        ("d5_gold", "bigint"),
        [("t", 9)],
    )
