"""Tests for count features, the feature catalog and categorical domain comparisons."""

import pytest

from sidewise.ml.encoding import FeatureEncoder, encode_features
from sidewise.operators import categories, domains
from sidewise.operators.splits import union_splits
from sidewise.schema import MATCH_KEY
from tests.made_up import heroes, make_player_with_items, match, matches
from tests.support import collect_sorted_rows


@pytest.fixture
def both_splits():
    train_df = matches(
        match("a", heroes(11, 100, 10, 10, None), heroes(9, 11), game_mode=22),
        match(
            "b",
            [make_player_with_items("item_Blade", "item_blade", "item_tango")],
            game_mode=2,
        ),
    )
    test_df = matches(
        match(
            "t", heroes(10, 77), [make_player_with_items("item_a.b `c`")], game_mode=23
        )
    )
    return union_splits(train_df, test_df)


def test_heroes_are_indexed_in_lexicographic_order(both_splits):
    counts_df = categories.hero_counts(both_splits)
    assert collect_sorted_rows(
        counts_df, MATCH_KEY, "side", "hero_id", "position", "n"
    ) == [
        ("a", "d", 9, 3, 1),
        ("a", "d", 11, 2, 1),
        ("a", "r", 10, 0, 2),
        ("a", "r", 11, 2, 1),
        ("a", "r", 100, 1, 1),
        ("t", "r", 10, 0, 1),
    ]


def test_legacy_names_have_a_suffix_only_for_heroes_on_both_sides(both_splits):
    assert collect_sorted_rows(
        categories.legacy_hero_counts(both_splits), MATCH_KEY, "feature"
    ) == [
        ("a", "10"),
        ("a", "100"),
        ("a", "11_d"),
        ("a", "11_r"),
        ("t", "10"),
        ("t", "77"),
    ]


def test_unseen_mode_is_one_hot_encoded_as_all_zeros(both_splits):
    encoded_df = categories.one_hot_encode(both_splits, "game_mode").filter(
        "split = 'test'"
    )
    assert collect_sorted_rows(encoded_df, "feature", "value") == [
        ("game_mode_2", 0),
        ("game_mode_22", 0),
    ]


def test_first_player_without_items_nulls_only_anchored_counts():
    radiant = [make_player_with_items(None), make_player_with_items("item_x", "item_x")]
    dire = [make_player_with_items("item_tango")]
    matches_df = matches(match("a", radiant, dire))
    assert collect_sorted_rows(categories.item_counts(matches_df)) == [
        ("a", "r", "x", 2)
    ]
    assert collect_sorted_rows(categories.anchored_item_counts(matches_df)) == [
        ("a", "d", True, [], []),
        ("a", "r", False, None, None),
    ]


def test_heroes_and_modes_come_from_train_and_items_from_both_splits(both_splits):
    assert encode_features(both_splits).drop(families=["diff", "hero_d"]).names == [
        *("10_r", "100_r", "11_r", "9_r"),
        *("lobby_type", "game_time", "objectives_len", "chat_len"),
        *("game_mode_2", "game_mode_22"),
        *("r_item_Blade", "r_item_blade", "d_item_a.b `c`"),
    ]


def test_selects_features_by_family_name_or_pattern(both_splits):
    feature_table = encode_features(both_splits).keep(
        families=["mode"], names=["10_r"], pattern="_item_"
    )
    wide_df = feature_table.to_wide().drop("split")
    assert wide_df.columns[1:] == [
        *("10_r", "game_mode_2", "game_mode_22"),
        *("r_item_Blade", "r_item_blade#4", "d_item_a.b `c`"),
    ]
    assert collect_sorted_rows(wide_df) == [
        ("a", 2, 0, 1, 0, 0, 0),
        ("b", 0, 1, 0, 1, 1, 0),
        ("t", 1, 0, 0, 0, 0, 1),
    ]


def test_matches_without_categorical_values_still_get_dense_features():
    matches_df = matches({MATCH_KEY: "bare"})
    (row,) = FeatureEncoder().fit(matches_df).transform(matches_df).collect()
    assert row.features == [0.0] * 27 + [None] * 4


def test_domain_checks_report_differences_between_splits(both_splits):
    domain_specs = domains.hero_domains(both_splits) | domains.mode_domain()
    counts_df = domains.domain_counts(both_splits, domain_specs)
    assert collect_sorted_rows(domains.compare_heroes(counts_df)) == [
        ("d", False, 2, 0, [9, 11], []),
        ("r", False, 3, 2, [11, 100], [77]),
    ]
    assert collect_sorted_rows(domains.compare_modes(counts_df)) == [
        (False, [23], 1, 1)
    ]


def test_domain_checks_pass_on_empty_input():
    empty_df = union_splits(matches(), matches())
    counts_df = domains.domain_counts(
        empty_df, domains.hero_domains(empty_df) | domains.mode_domain()
    )
    assert collect_sorted_rows(domains.compare_heroes(counts_df)) == [
        (side, True, 0, 0, [], []) for side in "dr"
    ]
    assert collect_sorted_rows(domains.compare_modes(counts_df)) == [(True, [], 0, 0)]
