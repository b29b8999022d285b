"""Tests for the side outputs that queries write, read back from their logged locations."""

import logging

import numpy as np
import pytest
from pytest import approx

from sidewise.queries import ingestion, matches, profiling
from sidewise.schema import MATCH_KEY
from sidewise.sources.locations import Location
from sidewise.sources.stored import StoredTable
from sidewise.sources.tables import read_table
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, odd_tables, caplog):
    """Provide a function that runs a query and returns its result and logged output location."""

    def run_query(query):
        with caplog.at_level(logging.INFO, "sidewise.queries.inputs"):
            result_df = query(spark, odd_tables.path)
        return result_df, Location(spark, caplog.messages[0].rpartition(" goes to ")[2])

    return run_query


def test_quarantine_stores_text_and_verdict_of_all_rejected_lines(
    spark, odd_tables, run
):
    verdicts_df, output_dir = run(ingestion.audit_match_lines)
    lines_df = read_table(spark, odd_tables.path, "match_lines")
    rejected_df = verdicts_df.filter("verdict != 'kept'").join(lines_df, "line_id")
    columns = "line_id", "verdict", "line"
    assert (
        collect_sorted_rows(StoredTable(output_dir).read(), *columns)
        == collect_sorted_rows(rejected_df, *columns)
        != []
    )


def test_stored_matches_exclude_target_fields(run):
    result_df, output_dir = run(matches.training_labels)
    stored_df = StoredTable(output_dir / "matches").read()
    assert not any(
        field_name in stored_df.schema.json()
        for field_name in ("targets", "radiant_win", "label")
    )
    assert collect_sorted_rows(stored_df, "split", MATCH_KEY) == collect_sorted_rows(
        result_df, "split", MATCH_KEY
    )
    assert StoredTable(output_dir / "labels").read().columns == [MATCH_KEY, "label"]


def test_downcast_narrows_types_and_preserves_integer_values(spark, odd_tables, run):
    _, output_dir = run(profiling.downcast_table)
    stored_df = StoredTable(output_dir).read()
    source_df = read_table(spark, odd_tables.path, "train_features")
    assert stored_df.columns == source_df.columns
    assert {"tinyint", "float"} <= {dtype for _, dtype in stored_df.dtypes}
    lossless_columns = [MATCH_KEY, "game_time", "r1_gold", "d5_kills"]
    assert collect_sorted_rows(stored_df, *lossless_columns) == collect_sorted_rows(
        source_df, *lossless_columns
    )
