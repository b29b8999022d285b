"""Tests for streaming jobs, which are stopped after each batch and restarted from their checkpoints."""

import pytest
from pyspark.sql.functions import isnotnull
from pytest import approx
from sidewise.operators.upserts import UpsertTable
from sidewise.schema import MATCH_KEY, PROBABILITY_COLUMN
from sidewise.sources.stored import StoredTable
from sidewise.streaming.blending import (
    StreamingBlend,
    blend_stream,
    get_latest_predictions,
)
from sidewise.streaming.jobs import create_append_job, estimate_state_partitions
from sidewise.streaming.replay import replay_as_stream
from sidewise.streaming.scoring import unseen_category_stream
from sidewise.streaming.training import (
    labelled_row_stream,
    match_feature_stream,
    scaler_statistics_stream,
)
from tests.made_up import heroes, make_player_with_items, lines, match, matches
from tests.support import NAN, make_df, collect_sorted_rows, stop

TARGETS_SCHEMA = f"{MATCH_KEY} string, radiant_win boolean"


@pytest.fixture
def deliver(spark, folder):
    """Provide a function that appends rows to a source directory and returns a new stream over it."""

    def append_batch(batch_df, source_dir="inbox"):
        batch_df.coalesce(1).write.mode("append").parquet((folder / source_dir).path)
        return spark.readStream.schema(batch_df.schema).parquet(
            (folder / source_dir).path
        )

    return append_batch


def _make_predictions_df(*rows):
    prediction_rows = [
        (f"submission_2024-03-0{day}_00_00_00_{model_tag}.csv", *rest)
        for model_tag, day, *rest in rows
    ]
    return make_df(
        f"file_name string, {MATCH_KEY} string, {PROBABILITY_COLUMN} double",
        *prediction_rows,
    )


def test_replay_emits_each_row_once_across_micro_batches(spark, folder):
    job = create_append_job(
        replay_as_stream(spark.range(100, numPartitions=1), folder / "inbox", 4), folder
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [25] * 4
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(spark.range(100))


def test_match_features_apply_corrections_and_ignore_stale_updates(deliver, folder):
    def make_match_with_gold(key, gold):
        return match(key, [{"gold": gold}])

    batches = [
        (
            lines(
                make_match_with_gold("a", 1),
                make_match_with_gold("b", 2),
                "junk",
                day=3,
            ),
            [("a", 1), ("b", 2)],
        ),
        (lines(make_match_with_gold("a", 3), first_id=3, day=4), [("a", 3), ("b", 2)]),
        (
            lines(
                make_match_with_gold("b", 4), make_match_with_gold("c", 5), first_id=4
            ),
            [("a", 3), ("b", 2), ("c", 5)],
        ),
    ]
    for batch_df, expected in batches:
        result_df = match_feature_stream(deliver(batch_df), folder).catch_up()
        assert collect_sorted_rows(result_df, MATCH_KEY, "gold_diff") == expected


def test_empty_stream_produces_empty_table(folder):
    assert (
        match_feature_stream(replay_as_stream(lines(), folder / "inbox"), folder)
        .catch_up()
        .isEmpty()
    )


def test_label_is_joined_once_regardless_of_arrival_order(deliver, folder):
    batches = [
        (
            [match("a"), match("x", game_mode=16)],
            [("b", False), ("b", False), ("x", True)],
            [],
        ),
        ([match("b"), match("c")], [("a", True), ("c", None)], [("a", 1), ("b", 0)]),
        ([], [("a", True), ("b", False)], [("a", 1), ("b", 0)]),
    ]
    for records, targets, expected in batches:
        streams = deliver(matches(*records)), deliver(
            make_df(TARGETS_SCHEMA, *targets), "targets"
        )
        result_df = labelled_row_stream(*streams, folder, state_partitions=2).catch_up()
        assert collect_sorted_rows(result_df, MATCH_KEY, "label") == expected

    state_df = folder.spark.read.format("statestore").load((folder / "checkpoint").path)
    group_state_df = state_df.select(
        f"key.{MATCH_KEY}", "value.groupState.*"
    ).withColumn("row", isnotnull("row"))
    assert collect_sorted_rows(group_state_df) == [
        ("a", True, False, None),
        ("b", True, False, None),
        ("c", False, True, None),
        ("x", False, False, 1),
    ]
    assert {"0", "1"} == set((folder / "checkpoint/state/0").names()) - {"_metadata"}


def test_partition_estimate_uses_all_cores_for_large_state(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    key_counts = [0, 7000, 700_000, 4_200_000, 30_000_000]
    assert [
        estimate_state_partitions(spark, key_count) for key_count in key_counts
    ] == [4, 4, 12, 12, 36]


def test_streaming_scaler_statistics_match_batch_computation(deliver, folder):
    schema = "game_mode bigint, x double, constant double, empty double"
    for rows in (
        [(22, 1.0, 0.1, None), (16, 99.0, 5.0, 1.0)],
        [(22, NAN, 0.1, NAN), (22, 2.0, 0.1, None)],
    ):
        result_df = scaler_statistics_stream(
            deliver(make_df(schema, *rows)), folder
        ).catch_up()
    assert collect_sorted_rows(result_df) == [
        ("constant", 3, 0, 0.1, 1.0),
        ("empty", 0, 3, None, None),
        ("game_mode", 3, 0, 22.0, 1.0),
        ("x", 2, 1, 1.5, approx((0.5 / 3) ** 0.5)),
    ]


def test_unseen_categories_are_counted_once_per_match(deliver, folder):
    train_df = matches(
        match("known", heroes(1), [make_player_with_items("item_axe")], game_mode=22)
    )
    for record in (
        match("a", heroes(1, 2, 2), heroes(1), game_mode=22),
        match(
            "b",
            [make_player_with_items("item_axe", "item_tango", "n/a", hero_id=2)],
            game_mode=23,
        ),
    ):
        result_df = unseen_category_stream(
            deliver(matches(record)), train_df, folder
        ).catch_up()
    assert collect_sorted_rows(result_df) == [
        ("game_mode", "23", 1),
        ("hero_d", "1", 1),
        ("hero_r", "2", 2),
        ("item_r", "", 1),
        ("item_r", "axe", 1),
    ]


def test_newer_run_retracts_predictions_of_older_run(deliver, folder):
    batches = [
        ([("RF", 1, "a", 0.9)], []),
        ([("LR", 2, "a", 0.25), ("LR", 2, "b", 0.5)], [("a", 0.25, 1), ("b", 0.5, 1)]),
        ([("LR", 2, "b", 0.75), ("LR", 1, "c", 0.5)], [("a", 0.25, 1)]),
        ([("XGB", 1, "a", 0.75)], [("a", 0.5, 2)]),
        ([("LR", 3, None, NAN)], [("a", 0.75, 1)]),
    ]
    for rows, expected in batches:
        assert (
            collect_sorted_rows(
                blend_stream(deliver(_make_predictions_df(*rows)), folder, 2).catch_up()
            )
            == expected
        )


def test_blend_batch_without_newer_run_updates_only_its_own_keys(
    deliver, folder, monkeypatch
):
    first_batch_df = _make_predictions_df(
        *(("LR", 1, str(key), 0.5) for key in range(500))
    )
    blend_stream(deliver(first_batch_df), folder, 2).catch_up()
    job = blend_stream(
        deliver(_make_predictions_df(("LR", 1, "7", 0.25), ("LR", 1, "x", 0.5))),
        folder,
        2,
    )
    with monkeypatch.context() as patch:
        patch.setattr(UpsertTable, "read", stop)
        query = job.start(availableNow=True)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 2
    assert StoredTable(folder / "blend").read(start=1).count() == 2
    assert job.read().count() == 500


def test_retrying_failed_blend_batch_is_idempotent(folder, monkeypatch):
    StreamingBlend(folder).absorb(
        get_latest_predictions(_make_predictions_df(("LR", 1, "a", 0.25))), 0
    )
    second_batch_df = get_latest_predictions(_make_predictions_df(("LR", 1, "b", 0.5)))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(UpsertTable, "upsert", stop)
        StreamingBlend(folder).absorb(second_batch_df, 1)
    for _ in range(2):
        StreamingBlend(folder).absorb(second_batch_df, 1)
        assert collect_sorted_rows(StreamingBlend(folder).read()) == [
            ("a", 0.25, 1),
            ("b", 0.5, 1),
        ]
