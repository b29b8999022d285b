"""ROC AUC evaluation queries for models, blends and individual features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sidewise.functions.numbers import round_double
from sidewise.ml.encoding import SideDifferences
from sidewise.operators import auc
from sidewise.operators.blending import pivot_holdout_scores, score_blends
from sidewise.operators.cells import attach_position_names, unpivot_vector
from sidewise.operators.sides import difference_column_name
from sidewise.operators.splits import attach_labels, exclude_mode, with_label
from sidewise.schema import MATCH_KEY, STATISTICS
from sidewise.sources.tables import read_table

COMPARED_MODELS = ("LGBM", "LR", "NB", "RF", "XGB")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC for each model and holdout split."""
    return auc.roc_auc(_load_labelled_scores(spark, data_dir), ["model", "split_no"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC over its pooled holdout splits, to within 0.002."""
    estimates = auc.approximate_roc_auc(
        _load_labelled_scores(spark, data_dir), ["model"]
    )
    return estimates.withColumnRenamed("auc", "approx_auc")


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by mean holdout AUC and report the spread across splits."""
    summary = auc.summarize_aucs(roc_auc(spark, data_dir), ["model"])
    return summary.withColumn("model_rank", auc.rank_by(col("auc_mean")))


def auc_by_game_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC per model and game mode to identify modes that are hard to predict."""
    modes = read_table(spark, data_dir, "train_features").select(MATCH_KEY, "game_mode")
    valid_scores = (
        _load_labelled_scores(spark, data_dir).dropna().join(modes.dropna(), MATCH_KEY)
    )
    return auc.roc_auc(valid_scores, ["model", "game_mode"])


def rank_features_by_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank side-difference features by the distance of their univariate AUC from 0.5."""
    matches = with_label(exclude_mode(read_table(spark, data_dir, "train_matches")))
    differences = SideDifferences().transform(matches.dropna(subset="label"))
    cells = unpivot_vector(differences, keep=["label"])
    aucs = auc.roc_auc(cells, ["position"], round_double(col("value"), 9))
    return attach_position_names(
        aucs, [difference_column_name(name) for name in STATISTICS], "feature"
    ).select(
        "feature", "auc", auc.rank_by(F.abs(col("auc") - 0.5)).alias("feature_rank")
    )


def compare_blends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout AUC of every equal-weight blend of the five compared models."""
    pivoted_scores = pivot_holdout_scores(
        read_table(spark, data_dir, "holdout_scores"), COMPARED_MODELS
    )
    targets = read_table(spark, data_dir, "train_targets")
    return score_blends(attach_labels(pivoted_scores, targets), COMPARED_MODELS)


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the holdout scores, then left join their labels."""
    scores = read_table(spark, data_dir, "holdout_scores").distinct()
    return attach_labels(scores, read_table(spark, data_dir, "train_targets"), "left")
