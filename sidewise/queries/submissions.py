"""Queries that read, validate, align and blend prediction files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, forall

from sidewise.ml.logistic import LogisticRegression
from sidewise.operators import blending, comparisons
from sidewise.operators.splits import attach_labels
from sidewise.plans.blending import blend_best
from sidewise.queries.inputs import create_scratch_folder, create_scratch_project
from sidewise.schema import MATCH_KEY, PROBABILITY_COLUMN
from sidewise.session import materialize
from sidewise.sources.submissions import export_files, scan_runs
from sidewise.sources.tables import read_table

ALIGNED_MODELS = ("LR", "RF", "NB", "XGB", "LGBM")


def scan_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all runs in a directory of prediction files, adding the model and run timestamp."""
    scratch_dir = create_scratch_folder(spark, "submissions")
    export_files(read_table(spark, data_dir, "submissions"), scratch_dir)
    return scan_runs(scratch_dir)


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest file, its row count and the number of older runs."""
    latest = blending.get_latest_runs(
        blending.runs_in(read_table(spark, data_dir, "submissions"))
    )
    return latest.select("model", "file_name", "run_ts", "older_runs", "row_count")


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ``ALIGNED_MODELS`` predictions per test match, one column per model."""
    return _load_latest_predictions(spark, data_dir, ALIGNED_MODELS)


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file has one prediction per test match, and report any violations."""
    predictions = read_table(spark, data_dir, "submissions")
    return blending.validate_files(
        predictions, read_table(spark, data_dir, "test_matches")
    )


def blend_leaderboard_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blend of the three models with the best public scores."""
    return blend_best(
        create_scratch_project(spark, "leaderboard-blend"),
        read_table(spark, data_dir, "leaderboard"),
        keys=read_table(spark, data_dir, "test_matches"),
        predictions=read_table(spark, data_dir, "submissions"),
    ).rows


def stack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack three models' latest runs using a logistic regression fit on holdout predictions."""
    scores = read_table(spark, data_dir, "holdout_scores").filter(
        col(PROBABILITY_COLUMN).between(0, 1)
    )
    pivoted_scores = blending.pivot_holdout_scores(scores, blending.BLEND_MODELS)
    complete_scores = pivoted_scores.filter(
        forall("features", lambda probability: probability.isNotNull())
    )
    train = attach_labels(complete_scores, read_table(spark, data_dir, "train_targets"))
    meta_model = LogisticRegression().fit(materialize(train))

    base_predictions = _load_latest_predictions(spark, data_dir, blending.BLEND_MODELS)
    test = base_predictions.withColumn(
        "features", array(*base_predictions.drop(MATCH_KEY).columns)
    )
    return meta_model.transform(test).select(
        *base_predictions.columns, PROBABILITY_COLUMN
    )


def submission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's public score, gain over earlier runs and mean absolute prediction shift."""
    table_names = ("submissions", "leaderboard", "test_matches")
    return comparisons.run_history(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def correlate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate models' latest predictions pairwise. Less correlated models add more to a blend."""
    table_names = ("submissions", "test_matches")
    return comparisons.model_correlations(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def _load_latest_predictions(
    spark: SparkSession, data_dir: str, models: tuple[str, ...]
) -> DataFrame:
    predictions = read_table(spark, data_dir, "submissions")
    latest_files = blending.get_latest_files(blending.runs_in(predictions), models)
    return blending.align(
        predictions, latest_files, read_table(spark, data_dir, "test_matches")
    )
