"""Long-format counts, one-hot encodings and vocabularies for heroes, game modes and items.

Counts are computed within each match row, so only building a vocabulary requires a shuffle,
and that shuffle is limited to each task's distinct values.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    col,
    concat_ws,
    explode,
    inline,
    inline_outer,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from sidewise.functions.arrays import constant_array, copies
from sidewise.operators.joins import join_lookup
from sidewise.operators.rosters import detect_player_layout
from sidewise.operators.splits import get_key_columns, is_train
from sidewise.schema import CONSUMABLES, SIDES
from sidewise.sources.tables import collect_bounded, create_local_dataframe

# Legacy feature tables omit single-digit hero ids, and a side's items if its first player has none.
LEGACY_MIN_HERO_ID = 10
LEGACY_ANCHOR_SEAT = 1


def sort_distinct_as_text(tokens: Iterable[int | str]) -> list:
    """Deduplicate tokens and sort them lexicographically, like feature columns: 10, 100, 11."""
    return sorted(set(tokens), key=str)


def training_vocabulary(df: DataFrame, column: str) -> list:
    """Return a column's distinct non-null training values, sorted lexicographically."""
    distinct_df = df.filter(is_train(df)).select(column).dropna().distinct()
    return sort_distinct_as_text(
        value for (value,) in collect_bounded(distinct_df, f"values of {column}")
    )


def hero_counts(matches: DataFrame) -> DataFrame:
    """Count the heroes of each side, with their ``position`` in the training vocabulary.

    Heroes absent from the training split are dropped.
    """
    counts = _token_counts(matches, detect_player_layout(matches).heroes, "hero_id")
    vocabulary = enumerate(training_vocabulary(counts, "hero_id"))
    vocabulary_df = create_local_dataframe(
        matches.sparkSession, vocabulary, "position int, hero_id bigint"
    )
    return counts.join(broadcast(vocabulary_df), "hero_id").select(
        *get_key_columns(matches), "side", "hero_id", "position", "n"
    )


def legacy_hero_counts(matches: DataFrame) -> DataFrame:
    """Count heroes using the legacy feature names.

    Each split has its own vocabulary. A hero's ``feature`` is ``<id>_<side>`` if it appears on
    both sides in that split, and ``<id>`` otherwise.
    """
    counts = _token_counts(matches, detect_player_layout(matches).heroes, "hero_id")
    counts = counts.filter(col("hero_id") >= LEGACY_MIN_HERO_ID)
    hero_usage = counts.groupBy("split", "hero_id").agg(
        least(*(bool_or(col("side") == side) for side in SIDES)).alias("on_both_sides")
    )
    feature_name = concat_ws("_", "hero_id", when(col("on_both_sides"), col("side")))
    return join_lookup(counts, hero_usage, ["split", "hero_id"]).select(
        *get_key_columns(matches), feature_name.alias("feature"), "n"
    )


def one_hot_encode(df: DataFrame, column: str) -> DataFrame:
    """Return a 0/1 ``value`` per row and ``feature``, named ``<column>_<training category>``."""
    value_type = df.schema[column].dataType.simpleString()
    levels = [
        {"level": level, "feature": f"{column}_{level}"}
        for level in training_vocabulary(df, column)
    ]
    key_columns = get_key_columns(df)
    exploded_df = df.select(
        *key_columns,
        col(column).alias("actual"),
        inline(constant_array(levels, f"struct<level: {value_type}, feature: string>")),
    )
    matches_level = col("actual").eqNullSafe(col("level"))
    return exploded_df.select(
        *key_columns, "feature", matches_level.cast("int").alias("value")
    )


def item_counts(
    matches: DataFrame, excluded_items: Sequence[str] = CONSUMABLES
) -> DataFrame:
    """Count the occurrences of each ``item`` across each side's inventories."""
    layout = detect_player_layout(matches)
    return _token_counts(
        matches, lambda side: layout.items(side, excluded_items), "item"
    )


def anchored_item_counts(
    matches: DataFrame,
    anchor_seat: int = LEGACY_ANCHOR_SEAT,
    excluded_items: Sequence[str] = CONSUMABLES,
) -> DataFrame:
    """Return each side's sorted ``items`` and their ``counts``, matching the legacy tables.

    Both are null unless the side is ``anchored``: the player in ``anchor_seat`` holds any item.
    """
    layout = detect_player_layout(matches)

    def build_side_columns(side: str) -> list[Column]:
        is_anchored = layout.holds_item(side, anchor_seat)
        return [
            is_anchored.alias("anchored"),
            layout.items(side, excluded_items).alias("held"),
        ]

    held_items = col("held")
    return (
        _explode_sides(matches, build_side_columns)
        .withColumn(
            "items", when(col("anchored"), sort_array(array_distinct(held_items)))
        )
        .withColumn("counts", transform("items", lambda item: copies(held_items, item)))
        .drop("held")
    )


def _explode_sides(
    matches: DataFrame, build_side_columns: Callable[[str], list[Column]]
) -> DataFrame:
    sides = array(
        *(struct(lit(side).alias("side"), *build_side_columns(side)) for side in SIDES)
    )
    key_columns = get_key_columns(matches)
    sides_df = matches.select(*key_columns, sides.alias("sides"))
    return sides_df.select(*key_columns, inline_outer("sides"))


def _token_counts(
    matches: DataFrame, get_tokens: Callable[[str], Column], token_column: str
) -> DataFrame:
    return (
        _explode_sides(matches, lambda side: [get_tokens(side).alias("tokens")])
        .withColumn(token_column, explode(array_distinct("tokens")))
        .withColumn("n", copies(col("tokens"), col(token_column)))
        .drop("tokens")
    )
