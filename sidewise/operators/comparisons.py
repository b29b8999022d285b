"""Compare runs with earlier runs of the same model and with runs of other models.

Only the list of runs is collected. It grows with the number of experiments, not with their size.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    covar_pop,
    expr,
    last,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from sidewise.functions.arrays import constant_array
from sidewise.functions.numbers import nan_to_null
from sidewise.operators.blending import file_values, get_latest_runs, runs_in
from sidewise.operators.ranks import compute_average_ranks
from sidewise.schema import MATCH_KEY
from sidewise.session import materialize
from sidewise.sources.submissions import tag_runs
from sidewise.sources.tables import collect_bounded, create_local_dataframe


def run_history(
    predictions: DataFrame, leaderboard: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return one row per run that has predictions or a leaderboard entry.

    ``public_score`` is the run's best score, and ``score_gain`` the change from the model's
    previous best. ``previous_file`` is the model's most recent earlier run with predictions.
    ``shared_matches`` counts the ``keys`` with a value in both runs, and ``mean_shift`` is the
    mean absolute difference between those values.
    """
    model_window = Window.partitionBy("model").orderBy("run_ts")
    preceding_window = model_window.rowsBetween(Window.unboundedPreceding, -1)
    prediction_files = predictions.select(
        "file_name", col("file_name").alias("present")
    ).distinct()
    best_score = F.max(nan_to_null("public_score")).alias("public_score")
    runs = tag_runs(
        prediction_files.join(
            leaderboard.groupBy("file_name").agg(best_score), "file_name", "full"
        )
    )
    runs = materialize(
        runs.select(
            "file_name",
            "model",
            "run_ts",
            "public_score",
            (col("public_score") - F.max("public_score").over(preceding_window)).alias(
                "score_gain"
            ),
            last("present", ignorenulls=True)
            .over(preceding_window)
            .alias("previous_file"),
        )
    )
    file_pairs = collect_bounded(
        runs.select("file_name", "previous_file").dropna(), "runs"
    )
    shifts = (
        _join_prediction_pairs(predictions, file_pairs, keys)
        .groupBy(
            constant_array(file_pairs, "array<string>")[col("pair")][0].alias(
                "file_name"
            )
        )
        .agg(
            count("*").alias("shared_matches"),
            expr("avg(abs(a - b))").alias("mean_shift"),
        )
    )
    return runs.join(broadcast(shifts), "file_name", "left").fillna(0, "shared_matches")


def model_correlations(predictions: DataFrame, keys: DataFrame) -> DataFrame:
    """Correlate the latest runs of each pair of models over the ``keys`` that both cover.

    ``pearson`` correlates the values and ``spearman`` their ranks among those ``shared_matches``.
    Both are null if either run is constant over those matches.
    """
    latest_runs = get_latest_runs(runs_in(predictions)).select("model", "file_name")
    run_pairs = list(combinations(sorted(collect_bounded(latest_runs, "models")), 2))
    paired_df = _join_prediction_pairs(
        predictions, [(a.file_name, b.file_name) for a, b in run_pairs], keys
    )
    long_df = paired_df.select(
        "pair", posexplode(array("a", "b")).alias("side", "value")
    )
    # With materialized inputs, adaptive execution can split a join skewed by heavily tied values.
    ranks = materialize(compute_average_ranks(long_df, ["pair", "side"]))
    for side, name in enumerate("ab"):
        side_ranks = (
            ranks.filter(col("side") == side)
            .drop("side")
            .toDF("pair", name, f"rank_{name}")
        )
        paired_df = paired_df.join(side_ranks, ["pair", name])

    correlations = paired_df.groupBy("pair").agg(
        count("*").alias("shared_matches"),
        _correlation("a", "b").alias("pearson"),
        _correlation("rank_a", "rank_b").alias("spearman"),
    )
    model_pairs = [(i, a.model, b.model) for i, (a, b) in enumerate(run_pairs)]
    model_pairs_df = create_local_dataframe(
        keys.sparkSession, model_pairs, "pair int, model_a string, model_b string"
    )
    return (
        model_pairs_df.join(broadcast(correlations), "pair", "left")
        .fillna(0, "shared_matches")
        .drop("pair")
    )


def _join_prediction_pairs(
    predictions: DataFrame, file_pairs: Sequence[tuple[str, str]], keys: DataFrame
) -> DataFrame:
    """Return the ``pair`` index and values ``a`` and ``b`` for each key a file pair shares."""
    file_names = sorted({name for pair in file_pairs for name in pair})
    file_indices = [
        {"a": file_names.index(a), "b": file_names.index(b)} for a, b in file_pairs
    ]
    exploded_pairs = posexplode(
        constant_array(file_indices, "struct<a: int, b: int>")
    ).alias("pair", "at")
    values_df = materialize(
        file_values(predictions, file_names)
        .join(keys, MATCH_KEY, "semi")
        .select("values")
    )
    return (
        values_df.select("values", exploded_pairs)
        .selectExpr("pair", "`values`[at.a] AS a", "`values`[at.b] AS b")
        .dropna()
    )


def _correlation(x: str, y: str) -> Column:
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
