"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from sidewise.operators.screening import parse_lines
from sidewise.queries import (
    encoding,
    evaluation,
    matches,
    neighbors,
    preparation,
    submissions,
)
from sidewise.sources.tables import read_table
from tests.support import physical_plan


@pytest.mark.parametrize(
    "query",
    [
        matches.flatten_wide,
        matches.player_metrics,
        matches.side_sums,
        matches.side_differences,
        encoding.attributes_stage,
        encoding.game_mode_indicators,
        encoding.item_counts,
        encoding.item_counts_anchored,
        preparation.standard_scale,
        preparation.prepare_matrix,
        preparation.shuffle_split,
    ],
)
def test_feature_queries_avoid_shuffles_and_python_udfs(spark, odd_tables, query):
    plan = physical_plan(query(spark, odd_tables.path))
    assert not re.search("Exchange|EvalPython|InArrow", plan)


@pytest.mark.parametrize(
    ("query", "wanted", "skipped"),
    [
        (encoding.hero_counts, "hero_id", "gold"),
        (encoding.item_counts, "hero_inventory", "hero_id"),
        (encoding.select_columns, "gold", "hero_inventory"),
        (encoding.select_columns, "game_time", "chat"),
        (matches.unnest_players, "gold", "purchase_log"),
        (matches.player_metrics, "purchase_log", "gold"),
        (matches.side_differences, "radiant_win", "hero_inventory"),
        (preparation.shuffle_split, "radiant_win", "players"),
    ],
)
def test_scans_prune_unused_nested_fields(spark, odd_tables, query, wanted, skipped):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", physical_plan(query(spark, odd_tables.path)))
    )
    assert wanted in read_schemas
    assert skipped not in read_schemas


def test_run_filter_is_pushed_down_to_scan(spark, odd_tables):
    plan = physical_plan(submissions.align_predictions(spark, odd_tables.path))
    assert re.search(r"PushedFilters: .*In\(file_name", plan)


def test_filter_does_not_reparse_json(spark, odd_tables):
    valid_df = parse_lines(read_table(spark, odd_tables.path, "match_lines")).filter(
        "defect IS NULL"
    )
    assert physical_plan(valid_df.select("record.*")).count('{"records":[') == 1


def test_auc_range_partitions_by_score_instead_of_sorting_whole_groups(
    spark, odd_tables
):
    plan = physical_plan(evaluation.roc_auc(spark, odd_tables.path))
    assert re.search(r"rangepartitioning\(model.*split_no.*score", plan)
    assert "SinglePartition" not in plan


def test_neighbor_search_applies_partial_top_k_before_shuffle(spark, odd_tables):
    plan = physical_plan(neighbors.nearest_neighbors(spark, odd_tables.path))
    assert "row_number(), 100, Partial" in plan
    assert not re.search("Cartesian|NestedLoop", plan)
