"""Preprocessing queries: imputation, scaling and holdout sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sidewise.ml.encoding import SideDifferences
from sidewise.ml.preparation import MeanImputer, Standardizer
from sidewise.ml.stages import Identity
from sidewise.operators.cells import numeric_columns
from sidewise.operators.holdouts import holdout_rows, with_holdouts
from sidewise.operators.splits import (
    exclude_mode,
    filter_split,
    union_splits,
    with_label,
)
from sidewise.queries.inputs import (
    load_feature_vectors,
    load_flat_matches,
    create_scratch_folder,
)
from sidewise.schema import MATCH_KEY, SCALAR_STATISTICS, SPLITS, TRAIN
from sidewise.session import materialize
from sidewise.sources.stored import store_tables
from sidewise.sources.tables import read_table


def identity_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass the targets through a no-op preprocessing stage and return them unchanged."""
    targets = read_table(spark, data_dir, "train_targets")
    return Identity().fit(targets).transform(targets)


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute both wide tables with training means, store them and return the imputed values.

    Game modes and hero IDs are categorical, so they are excluded from mean imputation.
    """
    tables = {
        split: read_table(spark, data_dir, f"{split}_features") for split in SPLITS
    }
    columns_to_impute = [
        name
        for name in numeric_columns(tables[TRAIN])
        if name != "game_mode" and not name.endswith("_hero_id")
    ]
    imputer = MeanImputer(columns=columns_to_impute, gaps_column="was_missing").fit(
        tables[TRAIN]
    )
    imputed_tables = {
        split: imputer.transform(table) for split, table in tables.items()
    }
    stored_tables = store_tables(
        create_scratch_folder(spark, "imputed"), imputed_tables
    )
    return imputer.filled_cells(union_splits(**stored_tables), ["split", MATCH_KEY])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the side differences of both splits using training statistics."""
    matches = exclude_mode(load_flat_matches(spark, data_dir))
    differences = materialize(SideDifferences().transform(matches))
    scaled = Standardizer().fit(filter_split(differences, TRAIN)).transform(differences)
    columns = [
        f"get(features, {index}) AS {name}_scaled"
        for index, name in enumerate(SCALAR_STATISTICS)
    ]
    return scaled.selectExpr("split", MATCH_KEY, *columns)


def prepare_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the full feature vectors using statistics from the labelled train rows."""
    feature_vectors = load_feature_vectors(spark, data_dir)
    labelled_train = filter_split(feature_vectors, TRAIN).filter(
        col("label").isNotNull()
    )
    return Standardizer().fit(labelled_train).transform(feature_vectors)


def shuffle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten independent holdout sets, each with 10% of the labelled training matches."""
    matches = with_label(exclude_mode(read_table(spark, data_dir, "train_matches")))
    return holdout_rows(with_holdouts(matches.select(MATCH_KEY, "label").dropna()))
