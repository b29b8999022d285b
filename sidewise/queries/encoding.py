"""Feature encoding for heroes, game modes and items, with train/test consistency checks."""

from pyspark.sql import DataFrame, SparkSession

from sidewise.ml.encoding import FeatureEncoder, FeatureEncoderModel, encode_features
from sidewise.operators import categories, domains
from sidewise.operators.catalog import (
    catalog_to_frame,
    build_dense_catalog,
    fit_catalog,
)
from sidewise.operators.splits import exclude_mode, filter_split
from sidewise.queries.inputs import load_flat_matches, load_nested_matches
from sidewise.schema import TRAIN


def attributes_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the wide exports as differences, hero counts, match columns and mode indicators.

    Both splits use the hero and game mode vocabularies fitted on train. Zero counts are omitted.
    """
    matches = exclude_mode(load_flat_matches(spark, data_dir))
    return (
        FeatureEncoder()
        .fit(filter_split(matches, TRAIN))
        .feature_table(matches)
        .to_long()
    )


def hero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players on each side using each hero in the training vocabulary."""
    return categories.hero_counts(exclude_mode(load_nested_matches(spark, data_dir)))


def hero_counts_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hero counts with legacy feature names, excluding single-digit hero IDs."""
    return categories.legacy_hero_counts(
        exclude_mode(load_flat_matches(spark, data_dir))
    )


def game_mode_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each match's game mode using the modes seen in training."""
    return categories.one_hot_encode(
        exclude_mode(load_flat_matches(spark, data_dir)), "game_mode"
    )


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the copies of each non-consumable item per side."""
    return categories.item_counts(exclude_mode(load_nested_matches(spark, data_dir)))


def item_counts_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy item counts, which are null for a side whose first player has no items."""
    return categories.anchored_item_counts(
        exclude_mode(load_nested_matches(spark, data_dir))
    )


def legacy_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all features using the legacy encoding, omitting zero counts.

    Single-digit hero IDs are excluded. Item counts are null if a side's first player has no items.
    """
    matches = exclude_mode(load_nested_matches(spark, data_dir))
    return encode_features(matches, FeatureEncoder.legacy()).to_long()


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feature with its position, its family and whether it is exempt from scaling."""
    return catalog_to_frame(
        spark, fit_catalog(exclude_mode(load_nested_matches(spark, data_dir)))
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features that need no vocabulary as columns, excluding lobby type and log lengths.

    Features are selected before encoding, so heroes, items and event logs are pruned from the scan.
    """
    matches = exclude_mode(load_nested_matches(spark, data_dir))
    exclusions = {"names": ["lobby_type"], "pattern": "_len$"}
    selected = [
        feature
        for feature in build_dense_catalog(matches)
        if not feature.is_among(**exclusions)
    ]
    return FeatureEncoderModel(features=selected).feature_table(matches).to_wide()


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each hero (by side) and each game mode per split."""
    matches = exclude_mode(load_flat_matches(spark, data_dir))
    domain_columns = domains.hero_domains(matches) | domains.mode_domain()
    return domains.domain_counts(matches, domain_columns).dropna()


def hero_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether train and test contain the same heroes per side, and list any differences."""
    matches = exclude_mode(load_nested_matches(spark, data_dir))
    return domains.compare_heroes(
        domains.domain_counts(matches, domains.hero_domains(matches))
    )


def mode_subset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether every test game mode appears in train, and count matches with unseen modes."""
    matches = exclude_mode(load_flat_matches(spark, data_dir))
    return domains.compare_modes(domains.domain_counts(matches, domains.mode_domain()))
