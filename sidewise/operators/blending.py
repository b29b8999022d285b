"""Select, validate, align and average predictions from multiple models.

Prediction rows have a ``file_name``, a key and a probability. A probability is *valid* if it
lies in [0, 1]. A file's *value* for a key is its single distinct valid probability, or null if
it has none or several. Partial aggregation collapses duplicates, so hot keys cause no skew.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from sidewise.functions import sql
from sidewise.functions.numbers import nan_to_null, round_double
from sidewise.operators.auc import roc_auc
from sidewise.operators.cells import unpivot_expressions, attach_position_names
from sidewise.operators.groups import top_n_per_group
from sidewise.schema import MATCH_KEY, PROBABILITY_COLUMN
from sidewise.sources.submissions import tag_runs

# The default models to blend, and the model tag of the blended output.
BLEND_MODELS = ("LR", "XGB", "LGBM")
BLEND_TAG = "ENSEMBLE"

_BLEND_DECIMALS = 12


def valid_probability() -> Column:
    """Return the probability if it lies in [0, 1], otherwise null."""
    return when(col(PROBABILITY_COLUMN).between(0, 1), col(PROBABILITY_COLUMN))


def runs_in(predictions: DataFrame) -> DataFrame:
    """Return one row per run: ``file_name``, ``row_count``, ``model`` and ``run_ts``."""
    return tag_runs(predictions.groupBy("file_name").agg(count("*").alias("row_count")))


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each model's latest run, with the number of ``older_runs`` it supersedes."""
    run_struct = struct(*(name for name in runs.columns if name != "model"))
    return (
        runs.groupBy("model")
        .agg(
            max_by(run_struct, "run_ts").alias("newest"),
            (count("*") - 1).alias("older_runs"),
        )
        .select("model", "newest.*", "older_runs")
    )


def get_latest_files(runs: DataFrame, models: Sequence[str]) -> dict[str, str | None]:
    """Map each model to the file name of its latest run, or None if it has no runs."""
    latest_runs = get_latest_runs(runs).filter(col("model").isin(*models))
    return dict.fromkeys(models) | dict(
        latest_runs.select("model", "file_name").collect()
    )


def get_best_runs(runs: DataFrame, leaderboard: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the best run of each of the ``top_n`` models by ``public_score``, excluding blends.

    Each file is ranked by its highest score. Ties are broken by latest run, then by model tag.
    """
    scores = leaderboard.groupBy("file_name").agg(
        F.max(nan_to_null("public_score")).alias("public_score")
    )
    scored_runs = runs.filter(col("model") != BLEND_TAG).join(
        scores.dropna(), "file_name"
    )
    sort_order = [desc("public_score"), desc("run_ts"), asc("model")]
    best_runs = (
        top_n_per_group(scored_runs, ["model"], sort_order)
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return best_runs.select("model", "file_name", "public_score")


def file_values(predictions: DataFrame, file_names: Sequence[str | None]) -> DataFrame:
    """Aggregate predictions to one row per key in a single shuffle.

    ``values`` holds each file's value, in ``file_names`` order. ``conflicts`` lists the files
    with more than one distinct valid probability for the key.
    """
    values, conflicts = [], []
    for name in file_names:
        probability = when(col("file_name") == name, col(PROBABILITY_COLUMN))
        min_prob = F.min(probability)
        max_prob = F.max(probability)
        values.append(when(min_prob == max_prob, min_prob))
        conflicts.append(when(min_prob != max_prob, lit(name)))
    return (
        predictions.filter(col("file_name").isin(*file_names))
        .filter(col(MATCH_KEY).isNotNull() & col(PROBABILITY_COLUMN).between(0, 1))
        .groupBy(MATCH_KEY)
        .agg(
            array(*values).cast("array<double>").alias("values"),
            array_compact(array(*conflicts).cast("array<string>")).alias("conflicts"),
        )
    )


def align(
    predictions: DataFrame, files_by_model: Mapping[str, str | None], keys: DataFrame
) -> DataFrame:
    """Return one row per key, with the value from each model's file in ``<model>_prob``."""
    joined_df = keys.select(MATCH_KEY).join(
        file_values(predictions, list(files_by_model.values())), MATCH_KEY, "left"
    )
    return joined_df.select(
        MATCH_KEY,
        *(
            col("values")[i].alias(f"{model.lower()}_prob")
            for i, model in enumerate(files_by_model)
        ),
    )


def average_values_by_key(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the unweighted mean of each key's non-null ``values``, counted in ``models_used``."""
    return df.select(
        MATCH_KEY, *keep, array_compact("values").alias("known")
    ).selectExpr(
        MATCH_KEY,
        *keep,
        f"try_divide(aggregate(known, 0D, (a, b) -> a + b), array_size(known)) AS {PROBABILITY_COLUMN}",
        "coalesce(array_size(known), 0) AS models_used",
    )


def validate_files(predictions: DataFrame, keys: DataFrame) -> DataFrame:
    """Report whether each file has exactly the expected keys, each with one valid probability."""
    valid_prob = valid_probability()
    key_stats = predictions.groupBy("file_name", MATCH_KEY).agg(
        count("*").alias("rows"),
        count(valid_prob).alias("usable_rows"),
        (F.min(valid_prob) == F.max(valid_prob)).alias("agrees"),
    )
    expected_keys = keys.select(MATCH_KEY, lit(True).alias("expected"))
    row_count = col("rows")
    is_expected = col("expected").isNotNull()
    report = (
        key_stats.join(expected_keys, MATCH_KEY, "left")
        .groupBy("file_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_expected, 0).otherwise(row_count)).alias("unknown_rows"),
            F.sum(row_count - col("usable_rows")).alias("bad_rows"),
            count_if(is_expected & (row_count > 1)).alias("repeated_matches"),
            count_if(is_expected & col("agrees")).alias("scored_matches"),
            count_if(is_expected & ~col("agrees")).alias("conflicting_matches"),
        )
    )
    unscored_count = keys.agg(count("*")).scalar() - col("scored_matches")
    error_count = F.expr(
        "unknown_rows + bad_rows + conflicting_matches + missing_matches"
    )
    report = report.withColumn(
        "missing_matches", unscored_count - col("conflicting_matches")
    )
    return report.withColumn("is_complete", error_count == 0)


def pivot_holdout_scores(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot to one row per ``split_no`` and key, with the models' probabilities as ``features``."""
    probability = nan_to_null(PROBABILITY_COLUMN)
    model_probs = [F.max(when(col("model") == model, probability)) for model in models]
    return (
        scores.filter(col("model").isin(*models))
        .groupBy("split_no", MATCH_KEY)
        .agg(array(*model_probs).alias("features"))
    )


def score_blends(holdout_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Score each model subset's mean by pooled AUC on labelled ``pivot_holdout_scores`` output."""
    subsets = [
        subset
        for size in range(1, len(models) + 1)
        for subset in combinations(range(len(models)), size)
    ]

    def build_mean_expr(subset: Sequence[int]) -> str:
        prob_exprs = [f"features[{i}]" for i in subset]
        count_expr = " + ".join(f"int({expr} IS NOT NULL)" for expr in prob_exprs)
        return f"try_divide({sql.total(prob_exprs)}, {count_expr})"

    means = unpivot_expressions(
        holdout_df, [build_mean_expr(subset) for subset in subsets], keep=["label"]
    )
    aucs = roc_auc(means, ["position"], round_double(col("value"), _BLEND_DECIMALS))
    blend_names = ["+".join(models[i] for i in subset) for subset in subsets]
    return attach_position_names(aucs, blend_names, "blend").select(
        "blend", coalesce(col("wins") + col("losses"), lit(0)).alias("cases"), "auc"
    )
