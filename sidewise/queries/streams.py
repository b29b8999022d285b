"""Streaming queries that replay full tables in micro-batches and return the final output."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct

from sidewise.ml.encoding import SideDifferences
from sidewise.ml.naive_bayes import BernoulliNaiveBayes
from sidewise.operators.splits import exclude_mode
from sidewise.queries.inputs import create_scratch_folder, load_scaled_differences
from sidewise.schema import MATCH_KEY
from sidewise.sources.locations import Location
from sidewise.sources.tables import read_table
from sidewise.streaming.blending import blend_stream
from sidewise.streaming.jobs import estimate_state_partitions
from sidewise.streaming.replay import replay_as_stream
from sidewise.streaming.scoring import prediction_stream, unseen_category_stream
from sidewise.streaming.training import (
    labelled_row_stream,
    match_feature_stream,
    scaler_statistics_stream,
)


def stream_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute side differences for the latest valid version of each match in the raw lines."""
    scratch_dir = create_scratch_folder(spark, "match-feature-stream")
    lines = _replay_table(scratch_dir, data_dir, "match_lines")
    return match_feature_stream(lines, scratch_dir).catch_up().drop("exported_at")


def stream_attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows with a stream-stream join of wide matches and their labels."""
    scratch_dir = create_scratch_folder(spark, "label-stream")
    matches = _replay_table(scratch_dir, data_dir, "train_features")
    targets = _replay_table(scratch_dir, data_dir, "train_targets")
    num_partitions = estimate_state_partitions(
        spark, read_table(spark, data_dir, "train_features").count()
    )
    return labelled_row_stream(
        matches, targets, scratch_dir, num_partitions, ["gold", "kills"]
    ).catch_up()


def stream_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean and scale of each numeric column in ``train_features``."""
    scratch_dir = create_scratch_folder(spark, "statistics-stream")
    return scaler_statistics_stream(
        _replay_table(scratch_dir, data_dir, "train_features"), scratch_dir
    ).catch_up()


def stream_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed test matches containing each hero, mode or item unseen in training."""
    scratch_dir = create_scratch_folder(spark, "category-stream")
    train = exclude_mode(read_table(spark, data_dir, "train_matches"))
    matches = _replay_table(scratch_dir, data_dir, "test_matches")
    return unseen_category_stream(matches, train, scratch_dir).catch_up()


def stream_score_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a naive Bayes pipeline, then score ``test_features`` with the saved model."""
    scratch_dir = create_scratch_folder(spark, "scoring-stream")
    train, scaler = load_scaled_differences(spark, data_dir)
    model_path = (scratch_dir / "model").path
    PipelineModel([SideDifferences(), scaler, BernoulliNaiveBayes().fit(train)]).save(
        model_path
    )
    matches = _replay_table(scratch_dir, data_dir, "test_features")
    return prediction_stream(matches, model_path, scratch_dir).catch_up()


def stream_blend_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the latest LR, XGB and LGBM runs from a stream of predictions."""
    scratch_dir = create_scratch_folder(spark, "blend-stream")
    (num_keys,) = (
        read_table(spark, data_dir, "submissions")
        .agg(approx_count_distinct(MATCH_KEY))
        .first()
    )
    predictions = _replay_table(scratch_dir, data_dir, "submissions")
    return blend_stream(
        predictions, scratch_dir, estimate_state_partitions(spark, num_keys)
    ).catch_up()


def _replay_table(scratch_dir: Location, data_dir: str, table_name: str) -> DataFrame:
    return replay_as_stream(
        read_table(scratch_dir.spark, data_dir, table_name),
        scratch_dir / "inbox" / table_name,
    )
