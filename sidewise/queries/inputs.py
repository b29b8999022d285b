"""Input loaders and scratch project helpers shared by the queries."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sidewise.ml.encoding import SideDifferences, encode_features
from sidewise.ml.preparation import Standardizer, StandardizerModel
from sidewise.operators.splits import (
    attach_labels,
    exclude_mode,
    union_splits,
    with_label,
)
from sidewise.plans.project import Project
from sidewise.session import materialize, new_scratch_path
from sidewise.sources.exports import EXPORT_TABLES, write_exports
from sidewise.sources.locations import Location
from sidewise.sources.match_files import export_match_lines
from sidewise.sources.tables import read_table

log = logging.getLogger(__name__)


class ScaledTrainingData(NamedTuple):
    """Standardized training ``rows`` and the fitted ``scaler`` for transforming other data."""

    rows: DataFrame
    scaler: StandardizerModel


def load_nested_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union the nested train and test match records."""
    train, test = (
        read_table(spark, data_dir, name) for name in ("train_matches", "test_matches")
    )
    return union_splits(train, test)


def load_flat_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union the wide train and test exports."""
    train, test = (
        read_table(spark, data_dir, name)
        for name in ("train_features", "test_features")
    )
    return union_splits(train, test)


def load_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize labels and full feature vectors for the nested matches of both splits."""
    matches = with_label(exclude_mode(load_nested_matches(spark, data_dir)))
    return materialize(encode_features(matches).rows)


def load_training_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute side differences for the wide train matches in the game modes used for training."""
    return SideDifferences().transform(
        exclude_mode(read_table(spark, data_dir, "train_features"))
    )


def load_labelled_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labels to ``load_training_differences`` and materialize the rows with a known outcome."""
    targets = read_table(spark, data_dir, "train_targets")
    return materialize(
        attach_labels(load_training_differences(spark, data_dir), targets)
    )


def load_scaled_differences(spark: SparkSession, data_dir: str) -> ScaledTrainingData:
    """Fit a scaler on ``load_labelled_differences`` and return it with the standardized rows."""
    differences = load_labelled_differences(spark, data_dir)
    scaler = Standardizer().fit(differences)
    return ScaledTrainingData(scaler.transform(differences), scaler)


def load_scoring_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute side differences for the wide test matches."""
    return SideDifferences().transform(read_table(spark, data_dir, "test_features"))


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty scratch folder under the shared folder and log its path."""
    folder = Location(spark, new_scratch_path(spark, purpose))
    folder.make_folder()
    log.info("The %s output goes to %s", purpose, folder.path)
    return folder


def create_scratch_project(spark: SparkSession, purpose: str) -> Project:
    """Create an empty project under the shared folder."""
    return Project(spark, create_scratch_folder(spark, purpose).path)


def create_project_with_raw_files(
    spark: SparkSession, data_dir: str, purpose: str
) -> Project:
    """Create a project and export the ``match_lines`` table to its raw folder."""
    project = create_scratch_project(spark, purpose)
    export_match_lines(read_table(spark, data_dir, "match_lines"), project.raw)
    return project


def create_project_with_exports(
    spark: SparkSession, data_dir: str, purpose: str
) -> Project:
    """Create a project and export the three wide tables to its raw folder as CSV."""
    project = create_scratch_project(spark, purpose)
    write_exports(
        {name: read_table(spark, data_dir, name) for name in EXPORT_TABLES}, project.raw
    )
    return project
