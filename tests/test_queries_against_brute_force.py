"""Tests for queries with no SQL equivalent, using brute-force references or known results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from sidewise.queries import (
    evaluation,
    evaluation_sql,
    jobs,
    jobs_sql,
    matches_sql,
    models_sql,
    neighbors,
    preparation_sql,
    profiling,
    profiling_sql,
    submissions,
    submissions_sql,
)
from sidewise.schema import (
    MATCH_KEY,
    METRICS,
    PROBABILITY_COLUMN,
    SCALAR_STATISTICS,
    STATISTICS,
)
from tests import brute_force

GOLD_DIFFERENCES_INDEX = SCALAR_STATISTICS.index("gold")
GOLD_MATRIX_INDEX = sorted(STATISTICS).index("gold")


class TrainTestMatrices:
    """Labelled training and test feature matrices from a SQL query, each sorted by match key."""

    def __init__(self, tables, statement: str):
        df = tables.pandas(statement).sort_values(MATCH_KEY)
        train_df = df[df.label.notna()]
        test_df = df[df.split == "test"]
        self.keys = train_df[MATCH_KEY].to_numpy()
        self.labels = train_df.label.to_numpy(int)
        self.train = np.stack(train_df.features)
        self.test = np.stack(test_df.features)
        self.test_keys = list(test_df[MATCH_KEY])
        self.holdouts = [
            brute_force.holdout_mask(self.keys, split) for split in range(10)
        ]

    def probabilities(self, predictions_df: pd.DataFrame) -> np.ndarray:
        """Validate and return the probabilities. Expects one row per test match, sorted by key."""
        assert list(predictions_df[MATCH_KEY]) == self.test_keys
        assert predictions_df[PROBABILITY_COLUMN].between(0, 1).all()
        return predictions_df[PROBABILITY_COLUMN].to_numpy()

    def holdout_aucs(self, fit_predict) -> list[float]:
        """Return the AUC of ``fit_predict(train, labels, holdout)`` per holdout, where defined."""
        aucs = [
            brute_force.auc(
                fit_predict(self.train[~mask], self.labels[~mask], self.train[mask]),
                self.labels[mask],
            )
            for mask in self.holdouts
        ]
        return [auc for auc in aucs if auc is not None]


def _fit_predict_logistic(matrix, labels, scored, c=1.0):
    weights = brute_force.logistic_weights(matrix, labels, c)
    return brute_force.logistic_probabilities(weights, scored)


def _rank_correlation(a, b) -> float:
    return np.corrcoef(pd.Series(a).rank(), pd.Series(b).rank())[0, 1]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    return table.to_pandas().sort_values(MATCH_KEY)


def with_query_result(query):
    """Parametrize a test's ``result`` fixture with the given query."""
    return pytest.mark.parametrize("result", [query], indirect=True)


@with_query_result(jobs.train_models)
@pytest.mark.on_tables("sf0.1")
def test_all_four_models_are_cross_validated_and_refitted(result, tables):
    data = TrainTestMatrices(tables, preparation_sql.PREPARE_MATRIX)
    results_by_model = dict(list(_to_sorted_pandas(result).groupby("model")))
    assert set(results_by_model) == {"LR", "RF", "NB", "LGBM"}

    def fit_predict_naive_bayes(*args):
        return brute_force.sigmoid(brute_force.naive_bayes_log_odds(*args))

    for model_name, fit_predict in {
        "LR": _fit_predict_logistic,
        "NB": fit_predict_naive_bayes,
    }.items():
        expected = fit_predict(data.train, data.labels, data.test)
        assert data.probabilities(results_by_model[model_name]) == approx(
            expected, abs=1e-7
        )
        aucs = data.holdout_aucs(fit_predict)
        assert list(results_by_model[model_name].cv_auc_mean.unique()) == [
            approx(np.mean(aucs), abs=1e-6)
        ]
        assert list(results_by_model[model_name].cv_auc_std.unique()) == [
            approx(np.std(aucs), abs=1e-6)
        ]

    gold_auc = brute_force.auc(data.train[:, GOLD_MATRIX_INDEX], data.labels)
    for predictions_df in (results_by_model["RF"], results_by_model["LGBM"]):
        assert predictions_df.cv_auc_mean.between(
            gold_auc - 0.03, gold_auc + 0.08
        ).all()
        assert (
            _rank_correlation(
                data.probabilities(predictions_df), data.test[:, GOLD_MATRIX_INDEX]
            )
            > 0.65
        )


@with_query_result(jobs.raw_to_submission)
@pytest.mark.on_tables("sf0.1")
def test_end_to_end_pipeline_blends_three_models(result, tables):
    gold_diff_df = tables.pandas(
        f"FROM ({jobs_sql.BUILD_FEATURES}) WHERE split = 'test' AND feature = 'gold_diff'"
    ).sort_values(MATCH_KEY)
    predictions_df = _to_sorted_pandas(result)
    assert list(predictions_df[MATCH_KEY]) == list(gold_diff_df[MATCH_KEY])
    base_predictions = predictions_df[["lr_prob", "xgb_prob", "lgbm_prob"]].to_numpy()
    assert ((base_predictions >= 0) & (base_predictions <= 1)).all()
    assert list(predictions_df[PROBABILITY_COLUMN]) == approx(
        base_predictions.mean(axis=1)
    )
    assert _rank_correlation(predictions_df.xgb_prob, gold_diff_df.value) > 0.6
    assert _rank_correlation(predictions_df.lgbm_prob, gold_diff_df.value) > 0.6


@with_query_result(jobs.eliminate_weak_features)
def test_feature_elimination_runs_independently_per_holdout(result, tables):
    long_df = tables.pandas(jobs_sql.LABELLED_ATTRIBUTES)
    wide_df = long_df.pivot(
        index=[MATCH_KEY, "label"], columns="feature", values="value"
    )
    wide_df = wide_df.dropna(axis=1, how="all").fillna(wide_df.mean())
    keys, labels = (
        wide_df.index.get_level_values(level).to_numpy()
        for level in (MATCH_KEY, "label")
    )
    matrix = brute_force.standardize(wide_df.to_numpy(), wide_df.to_numpy())
    feature_names = list(wide_df.columns)

    aucs = []
    for is_holdout in (brute_force.holdout_mask(keys, split) for split in range(10)):
        rounds = brute_force.elimination_rounds(
            matrix[~is_holdout], labels[~is_holdout], feature_names
        )
        scores = [
            (matrix[is_holdout][:, selected] @ weights[:-1]).round(9)
            for selected, weights in rounds
        ]
        aucs.append([brute_force.auc(score, labels[is_holdout]) for score in scores])
    mean_aucs = np.nanmean(np.array(aucs, float), axis=0)
    best_round = np.flatnonzero(mean_aucs >= mean_aucs.max() - 1e-12)[-1]
    rounds = enumerate(brute_force.elimination_rounds(matrix, labels, feature_names))
    last_round_by_feature = {
        feature_names[i]: round_idx
        for round_idx, (selected, _) in rounds
        for i in selected
    }
    assert {name: rest for name, *rest in result.to_pandas().to_numpy()} == {
        name: [round_idx, approx(mean_aucs[round_idx]), round_idx >= best_round]
        for name, round_idx in last_round_by_feature.items()
    }


@with_query_result(neighbors.approx_nearest_neighbors)
@pytest.mark.on_tables("sf0.1")
def test_approximate_neighbors_have_high_recall(result, tables):
    vectors_df = tables.pandas(models_sql.DIFFERENCE_VECTORS).set_index(MATCH_KEY)
    train_df = vectors_df[vectors_df.split == "train"]
    test_df = vectors_df[vectors_df.split == "test"]
    queries = np.stack(test_df.features)
    candidates = np.stack(train_df.features)
    scaled = (
        brute_force.standardize(points, candidates) for points in (queries, candidates)
    )
    distances = np.sqrt(brute_force.squared_distances(*scaled))

    pairs_df = result.to_pandas()
    query_idx = test_df.index.get_indexer(pairs_df[MATCH_KEY])
    neighbor_idx = train_df.index.get_indexer(pairs_df.neighbor_id)
    np.testing.assert_allclose(
        pairs_df.distance, distances[query_idx, neighbor_idx], atol=1e-9
    )
    assert not pairs_df.duplicated([MATCH_KEY, "neighbor_id"]).any()
    assert set(pairs_df[MATCH_KEY]) == set(test_df.index)
    hits = pairs_df.distance <= np.sort(distances)[query_idx, 99] + 1e-9
    assert hits.sum() >= 0.9 * 100 * len(test_df)


@with_query_result(submissions.stack_models)
def test_stacked_model_scores_only_complete_rows(result, tables):
    train_df = tables.pandas(submissions_sql.STACKING_CASES)
    predictions_df = _to_sorted_pandas(result)
    columns = ["lr_prob", "xgb_prob", "lgbm_prob"]
    base_predictions = _to_sorted_pandas(
        tables.arrow(submissions_sql.ALIGN_PREDICTIONS)
    )[columns].to_numpy()
    np.testing.assert_array_equal(predictions_df[columns], base_predictions)
    is_complete = ~np.isnan(base_predictions).any(axis=1)
    expected = _fit_predict_logistic(
        np.stack(train_df.features),
        train_df.label.to_numpy(),
        base_predictions[is_complete],
    )
    assert list(predictions_df[PROBABILITY_COLUMN][is_complete]) == approx(
        expected, abs=1e-7
    )
    assert predictions_df[PROBABILITY_COLUMN][~is_complete].isna().all()


@with_query_result(profiling.trim_outliers_until_stable)
def test_outliers_are_trimmed_until_convergence_for_each_metric(result, tables):
    players_df = tables.pandas(matches_sql.PLAYER_METRICS).query("split == 'train'")
    assert result["metric"].to_pylist() == list(METRICS)
    for metric, *stats in result.to_pandas().to_numpy():
        values = players_df[metric].dropna()
        num_passes, inliers = brute_force.trim(values)
        counts = [num_passes, len(values) - len(inliers), len(inliers)]
        assert stats == approx(
            [*counts, inliers.min(), inliers.max(), inliers.mean(), inliers.std()],
            1e-10,
        )


@with_query_result(profiling.approx_column_profile)
def test_approximate_distinct_counts_are_within_five_percent(result, tables):
    exact_df = tables.pandas(profiling_sql.EXACT_COLUMN_PROFILE)
    joined_df = exact_df.merge(
        result.to_pandas(), on=["split", "column_name", "row_count", "missing"]
    )
    assert len(joined_df) == len(exact_df) == len(result)
    assert (
        (joined_df.approx_uniques - joined_df.uniques).abs()
        <= np.maximum(2, joined_df.uniques / 20)
    ).all()
    assert ((joined_df.approx_uniques == 0) == (joined_df.uniques == 0)).all()
    assert (joined_df.approx_uniques <= joined_df.row_count - joined_df.missing).all()


@with_query_result(evaluation.approx_roc_auc)
def test_approximate_aucs_are_within_tolerance(result, tables):
    exact_df = tables.pandas(evaluation_sql.POOLED_ROC_AUC).sort_values("model")
    approx_df = result.to_pandas().sort_values("model")
    exact_columns = ["model", "wins", "losses"]
    np.testing.assert_array_equal(approx_df[exact_columns], exact_df[exact_columns])
    np.testing.assert_allclose(approx_df.approx_auc, exact_df.auc, rtol=0, atol=0.002)
