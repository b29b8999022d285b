"""Cross-validated recursive feature elimination using logistic regression weights."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sidewise.ml.classifier import ALL_ROWS, TrainingSet
from sidewise.ml.linear import LinearModel
from sidewise.ml.logistic import LogisticRegression
from sidewise.ml.selection import validate_grid
from sidewise.sources.tables import create_local_dataframe

_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class EliminationResult:
    """The last round that used each feature, and the mean holdout AUC of each round."""

    last_rounds: dict[str, int]
    aucs: Sequence[float | None]

    @property
    def selected(self) -> list[str]:
        """The features of the latest round with the highest AUC, or all if no AUC is defined."""
        scored_rounds = [(auc, i) for i, auc in enumerate(self.aucs) if auc is not None]
        _, best_round = max(scored_rounds, default=(None, 0))
        return [
            name
            for name, last_round in self.last_rounds.items()
            if last_round >= best_round
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return each feature's ``last_round``, that round's AUC and an ``is_selected`` flag."""
        selected = set(self.selected)
        rows = [
            (name, i, self.aucs[i], name in selected)
            for name, i in self.last_rounds.items()
        ]
        schema = "feature string, last_round int, round_auc double, is_selected boolean"
        return create_local_dataframe(spark, rows, schema)


def eliminate_features(
    training: TrainingSet, names: Sequence[str], c: float = 1.0
) -> EliminationResult:
    """Repeatedly keep the top half of the features by absolute weight until one remains.

    Expects standardized features. Each fold runs its own elimination on its training rows, so
    feature selection cannot leak into its holdout AUC. All folds share their passes over the data
    with the elimination on the full dataset.
    """
    estimator = LogisticRegression(c=c)
    splits = [*training.holdouts, ALL_ROWS]
    subsets = [np.arange(len(names))] * len(splits)
    rounds = [estimator.fit_splits(training, splits)]
    last_rounds = np.zeros(len(names), int)
    while len(subsets[-1]) > 1:
        subsets = [
            _select_top_half_by_weight(*fit, names) for fit in zip(rounds[-1], subsets)
        ]
        last_rounds[subsets[-1]] = len(rounds)
        rounds.append(estimator.refit_subsets(training, splits, rounds[-1], subsets))
    cv_results = validate_grid(
        training, [model for models in rounds for model in models[:-1]]
    )
    return EliminationResult(
        dict(zip(names, last_rounds.tolist())), [r.mean for r in cv_results]
    )


def _select_top_half_by_weight(
    model: LinearModel, subset: np.ndarray, names: Sequence[str]
) -> np.ndarray:
    """Select the top half by absolute weight, rounding out noise and breaking ties by name."""
    weights = model["weights"]
    ranked = sorted(
        subset, key=lambda i: (-round(abs(weights[i]), _WEIGHT_DECIMALS), names[i])
    )
    return np.sort(ranked[: math.ceil(len(subset) / 2)])
