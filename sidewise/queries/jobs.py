"""Queries that run complete jobs, each in a new project folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from sidewise.operators.blending import align
from sidewise.plans import blending, end_to_end, features, selection, training
from sidewise.queries.inputs import (
    create_scratch_project,
    create_project_with_exports,
    create_project_with_raw_files,
)
from sidewise.schema import MATCH_KEY, PROBABILITY_COLUMN
from sidewise.sources.submissions import export_files, read_runs
from sidewise.sources.tables import read_table, create_local_dataframe


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature tables from raw lines and return them in long format, omitting zero counts."""
    project = create_project_with_raw_files(spark, data_dir, "features")
    return features.build_features(project).feature_table().to_long()


def eliminate_weak_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features from the CSV exports and report the stage each reached and whether it was selected."""
    project = create_project_with_exports(spark, data_dir, "selection")
    return selection.select_features(project).to_frame(spark)


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate and refit the four default models, returning predictions with each model's AUC."""
    project = create_scratch_project(spark, "training")
    train, test = (
        read_table(spark, data_dir, name) for name in ("train_matches", "test_matches")
    )
    features.store_features(project, train, test)
    runs = training.train_models(project)

    cv_scores = [
        (model, file_name, aucs.mean, aucs.deviation) for model, file_name, aucs in runs
    ]
    schema = "model string, file_name string, cv_auc_mean double, cv_auc_std double"
    return (
        read_runs(project.submissions, [run.file_name for run in runs])
        .join(broadcast(create_local_dataframe(spark, cv_scores, schema)), "file_name")
        .select("model", MATCH_KEY, PROBABILITY_COLUMN, "cv_auc_mean", "cv_auc_std")
    )


def ensemble_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the latest LR, XGB and LGBM submissions for each test match."""
    project = create_scratch_project(spark, "blending")
    export_files(read_table(spark, data_dir, "submissions"), project.submissions)
    return blending.blend_latest(
        project, keys=read_table(spark, data_dir, "test_matches")
    ).rows


def raw_to_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on raw lines and return each test match's three predictions and their blend."""
    project = create_project_with_raw_files(spark, data_dir, "end-to-end")
    submission_files = end_to_end.run_pipeline(project)
    test_keys = features.FeatureSet.current(project).read("test_features")
    predictions = align(
        read_runs(project.submissions, submission_files.values()),
        submission_files,
        test_keys,
    )
    return predictions.withColumnRenamed("ensemble_prob", PROBABILITY_COLUMN)
