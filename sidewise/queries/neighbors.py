"""Nearest-neighbor search from test matches to training matches, using side differences."""

from pyspark.sql import DataFrame, SparkSession

from sidewise.ml.preparation import Standardizer
from sidewise.operators import neighbors
from sidewise.queries.inputs import (
    load_scaled_differences,
    load_scoring_differences,
    load_training_differences,
)
from sidewise.session import materialize

NUM_NEIGHBORS = 100


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 nearest training matches for each test match using exact search."""
    return _search_neighbors(spark, data_dir, neighbors.EXACT)


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 100 nearest neighbors, searching a smaller fraction of the training set as it grows."""
    return _search_neighbors(spark, data_dir, neighbors.APPROXIMATE)


def neighbor_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate among each test match's 100 nearest labelled training matches."""
    train, scaler = load_scaled_differences(spark, data_dir)
    test = scaler.transform(load_scoring_differences(spark, data_dir))
    return neighbors.neighbor_vote(test, train, NUM_NEIGHBORS)


def _search_neighbors(
    spark: SparkSession, data_dir: str, effort: neighbors.SearchBudget
) -> DataFrame:
    train = materialize(load_training_differences(spark, data_dir))
    scaler = Standardizer().fit(train)
    test = scaler.transform(load_scoring_differences(spark, data_dir))
    return neighbors.nearest_neighbors(
        test, scaler.transform(train), NUM_NEIGHBORS, effort
    )
