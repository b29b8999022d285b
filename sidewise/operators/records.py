"""Project nested match records into per-match, per-player and flattened tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from sidewise.functions import sql
from sidewise.functions.arrays import constant_array
from sidewise.operators.rosters import (
    PLAYER_FIELDS,
    NestedPlayerLayout,
    player_field_sql,
    player_column_name,
    get_source_field,
)
from sidewise.operators.splits import get_key_columns, is_train
from sidewise.schema import MATCH_KEY, OUTCOME_COLUMN, PLAYERS_PER_SIDE, SIDES

NamedFeature = tuple[str, Column | str]

# Match-level features.
MATCH_FEATURES: tuple[NamedFeature, ...] = (
    ("game_time", "game_time"),
    ("game_mode", "game_mode"),
    ("lobby_type", "lobby_type"),
    ("objectives_len", sql.length("objectives")),
    ("chat_len", sql.length("chat")),
)


def compute_match_features(
    matches_df: DataFrame, features: Sequence[NamedFeature] = MATCH_FEATURES
) -> DataFrame:
    """Evaluate named features for every match, in the order given.

    Each definition is a SQL expression or a Column, so callers can extend the default list::

        compute_match_features(matches_df, [*MATCH_FEATURES, ("minutes", F.col("game_time") / 60)])
    """
    columns = [
        (
            expr(f"{definition} AS {sql.quote_identifier(name)}")
            if isinstance(definition, str)
            else definition.alias(name)
        )
        for name, definition in features
    ]
    return matches_df.select(*get_key_columns(matches_df), *columns)


def flatten_matches(matches_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten each match to one wide row with its outcome, match features and all player fields."""
    layout = NestedPlayerLayout()
    features: list[NamedFeature] = [(name, name) for name in keep]
    if "targets" in matches_df.columns:
        features.append(
            (OUTCOME_COLUMN, when(is_train(matches_df), col("targets")[OUTCOME_COLUMN]))
        )
    features += MATCH_FEATURES
    features += [
        (player_column_name(side, seat, field), layout.seat_field(side, seat, field))
        for side in SIDES
        for seat in range(1, PLAYERS_PER_SIDE + 1)
        for field in PLAYER_FIELDS
    ]
    return compute_match_features(matches_df, features)


def explode_players(
    matches_df: DataFrame, fields: Sequence[str] = PLAYER_FIELDS
) -> DataFrame:
    """Return one row per player in a valid slot, with ``side``, ``seat`` and the given fields.

    Zipping the requested fields instead of exploding whole structs allows nested column pruning.
    """
    source_fields = ", ".join(f"players.{get_source_field(field)}" for field in fields)
    key_cols = get_key_columns(matches_df)
    players_df = matches_df.selectExpr(
        *key_cols, f"posexplode(arrays_zip({source_fields})) AS (slot, player)"
    )
    return players_df.filter(col("slot") < len(SIDES) * PLAYERS_PER_SIDE).select(
        *key_cols,
        constant_array(SIDES, "string")[
            expr(f"int(slot div {PLAYERS_PER_SIDE})")
        ].alias("side"),
        (col("slot") % PLAYERS_PER_SIDE + 1).alias("seat"),
        *(expr(f"{player_field_sql('player', field)} AS {field}") for field in fields),
    )


def extract_targets(matches_df: DataFrame) -> DataFrame:
    """Return the match key and target columns for every match with non-null ``targets``."""
    return matches_df.filter(col("targets").isNotNull()).select(MATCH_KEY, "targets.*")
