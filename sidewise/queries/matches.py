"""Match-level, player-level and side-level views of the match data."""

from pyspark.sql import DataFrame, SparkSession

from sidewise.operators import records, sides
from sidewise.operators.catalog import MATCH_COLUMNS
from sidewise.operators.joins import FeatureBlock, join_feature_blocks
from sidewise.operators.splits import (
    exclude_mode,
    filter_split,
    deduplicate_outcomes,
    union_splits,
    with_label,
)
from sidewise.queries.inputs import load_nested_matches, create_scratch_folder
from sidewise.schema import (
    MATCH_KEY,
    OUTCOME_COLUMN,
    METRICS,
    PLAYER_SCALARS,
    SIDES,
    TEST,
    TRAIN,
)
from sidewise.sources.stored import store_tables
from sidewise.sources.tables import read_table


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game time, game mode, lobby type and log lengths of each match."""
    return records.compute_match_features(load_nested_matches(spark, data_dir))


def flatten_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each match into one row with a ``<side><seat>_<field>`` column per player field."""
    return records.flatten_matches(load_nested_matches(spark, data_dir))


def unnest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occupied player slot, with the scalar fields."""
    return records.explode_players(load_nested_matches(spark, data_dir), PLAYER_SCALARS)


def player_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occupied player slot, with the six metrics and inventory item names."""
    return records.explode_players(
        load_nested_matches(spark, data_dir), [*METRICS, "items"]
    )


def extract_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the target fields from train matches with non-null targets."""
    return records.extract_targets(read_table(spark, data_dir, "train_matches"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store labels and match data separately to prevent target leakage.

    Returns the game mode and label of each stored match.
    """
    matches = with_label(exclude_mode(load_nested_matches(spark, data_dir)))
    labels = filter_split(matches, TRAIN).select(MATCH_KEY, "label")
    folder = create_scratch_folder(spark, "labels")
    stored_tables = store_tables(
        folder, {"matches": matches.drop("label"), "labels": labels}
    )
    modes = stored_tables["matches"].select("split", MATCH_KEY, "game_mode")
    train = filter_split(modes, TRAIN).join(stored_tables["labels"], MATCH_KEY, "left")
    return union_splits(train, filter_split(modes, TEST))


def side_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each of the 27 statistics by match and side."""
    return sides.compute_side_sums(load_nested_matches(spark, data_dir))


def side_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training match's outcome and its Radiant-minus-Dire difference per statistic."""
    matches = exclude_mode(read_table(spark, data_dir, "train_matches"))
    return matches.select(
        MATCH_KEY, *sides.difference_columns(matches), f"targets.{OUTCOME_COLUMN}"
    )


def assemble_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-side totals, match columns and outcomes separately, then join them on the match key."""
    matches = read_table(spark, data_dir, "train_features")
    blocks = {side: sides.compute_sums_for_side(matches, side) for side in SIDES}
    blocks["match"] = exclude_mode(matches).select(MATCH_KEY, *MATCH_COLUMNS)
    blocks["outcome"] = deduplicate_outcomes(
        read_table(spark, data_dir, "train_targets")
    )
    stored_tables = store_tables(create_scratch_folder(spark, "blocks"), blocks)
    return join_feature_blocks(
        [FeatureBlock(df, f"_{name}") for name, df in stored_tables.items()]
    )
