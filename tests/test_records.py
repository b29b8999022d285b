"""Tests for match record projections, per-side aggregates, splits and labels."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sidewise.ml.encoding import SideDifferences, encode_features
from sidewise.operators.downcasting import downcast
from sidewise.operators.records import (
    MATCH_FEATURES,
    flatten_matches,
    compute_match_features,
    explode_players,
)
from sidewise.operators.sides import difference_columns, compute_side_sums
from sidewise.operators.splits import (
    attach_labels,
    exclude_mode,
    union_splits,
    with_label,
)
from sidewise.schema import MATCH_KEY
from tests.made_up import make_player_with_items, match, matches, random_match
from tests.support import (
    NAN,
    assert_same_table,
    collect_column,
    make_df,
    collect_sorted_rows,
)


def test_match_features_accept_custom_expressions():
    extra_features = [
        ("minutes", col("game_time") / 60),
        ("is late", "game_time > 100"),
    ]
    result_df = compute_match_features(
        matches(match("a", game_time=90, chat=[])), [*MATCH_FEATURES, *extra_features]
    )
    assert result_df.columns[-3:] == ["chat_len", "minutes", "is late"]
    assert collect_sorted_rows(result_df) == [
        ("a", 90, None, None, None, 0, 1.5, False)
    ]


def test_explode_players_keeps_only_first_ten_players():
    matches_df = matches(
        {MATCH_KEY: "long", "players": [{"kills": n} for n in range(12)]},
        {MATCH_KEY: "short", "players": [None, {"kills": 4}]},
        {MATCH_KEY: "none"},
    )
    first_ten_rows = [("long", "rd"[n // 5], n % 5 + 1, n) for n in range(10)]
    expected = [*sorted(first_ten_rows), ("short", "r", 1, None), ("short", "r", 2, 4)]
    assert collect_sorted_rows(explode_players(matches_df, ["kills"])) == expected


def test_metrics_distinguish_empty_collections_from_nulls():
    players = [
        make_player_with_items(
            "item_tango", "item_tango", "abc", None, damage={"a": 2, "b": 3, "c": None}
        ),
        make_player_with_items(damage={}),
        {},
    ]
    result_df = explode_players(
        matches({MATCH_KEY: "a", "players": players}), ["damage_dealt", "items"]
    )
    assert collect_sorted_rows(result_df, "seat", "damage_dealt", "items") == [
        (1, 5, ["tango", "tango", "", None]),
        (2, 0, []),
        (3, None, None),
    ]


def test_side_sums_treat_missing_values_as_zero():
    matches_df = matches(
        match("a", r=[{"stuns": s} for s in (1.0, 2.0, None, NAN, 5.0)]),
        {MATCH_KEY: "b"},
    )
    assert collect_sorted_rows(
        compute_side_sums(matches_df), MATCH_KEY, "side", "stuns_sum"
    ) == [
        ("a", "d", 0.0),
        ("a", "r", 8.0),
        ("b", "d", 0.0),
        ("b", "r", 0.0),
    ]


def test_downcast_columns_do_not_overflow_when_summed():
    wide_df = flatten_matches(
        matches(match("a", r=[{"kills": 126}] * 5, d=[{"kills": -127}] * 5))
    )
    downcast_df = downcast(wide_df).table
    assert dict(downcast_df.dtypes)["r1_kills"] == "tinyint"
    assert collect_sorted_rows(
        downcast_df.select(difference_columns(downcast_df, ["kills"]))
    ) == [(1265,)]


@given(st.randoms(use_true_random=True))
def test_differences_negate_on_side_swap_and_ignore_player_order(rng):
    players = ((random_match(rng, "")["players"] or []) + [{}] * 10)[:10]
    radiant, dire = players[:5], players[5:]
    matches_df = matches(
        match("a", radiant, dire),
        match("b", dire, radiant),
        match("c", rng.sample(radiant, 5), dire[::-1]),
    )
    original, swapped, reordered = collect_column(
        SideDifferences().transform(matches_df), "features"
    )
    assert swapped == [-value for value in original]
    assert all(abs(a - b) < 1e-9 for a, b in zip(original, reordered))


def test_nested_and_wide_matches_give_the_same_features(spark, odd_tables):
    nested_df = spark.read.parquet(f"{odd_tables.path}/train_matches.parquet")
    wide_df = flatten_matches(nested_df)
    assert len(wide_df.columns) == 2 + 5 + 10 * 31
    assert_same_table(
        *(encode_features(df).to_long().toArrow() for df in (wide_df, nested_df))
    )


def test_exclude_mode_filters_only_train_split(spark):
    schema = f"{MATCH_KEY} string, game_mode bigint"
    train_df = make_df(schema, ("a", 16), ("b", 22), ("c", None))
    test_df = make_df(schema, ("a", 16))
    filtered_df = exclude_mode(union_splits(train_df, test_df))
    assert collect_sorted_rows(filtered_df, "split", MATCH_KEY) == [
        ("test", "a"),
        ("train", "b"),
        ("train", "c"),
    ]


def test_label_is_null_for_test_split():
    matches_df = matches(match("a", won=True))
    labelled_df = with_label(union_splits(matches_df, matches_df))
    assert "targets" not in labelled_df.columns
    assert collect_sorted_rows(labelled_df, "split", "label") == [
        ("test", None),
        ("train", 1),
    ]


def test_duplicate_targets_do_not_duplicate_rows():
    targets_df = make_df(
        f"{MATCH_KEY} string, radiant_win boolean",
        ("a", False),
        ("a", False),
        ("b", None),
    )
    keys_df = make_df(f"{MATCH_KEY} string", "a", "b", "A")
    assert collect_sorted_rows(attach_labels(keys_df, targets_df)) == [("a", 0)]
    assert collect_sorted_rows(attach_labels(keys_df, targets_df, "left")) == [
        ("A", None),
        ("a", 0),
        ("b", None),
    ]
