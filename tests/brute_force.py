"""Brute-force reference implementations used to verify the library's numerical methods."""

import hashlib
import math
from collections.abc import Sequence

import numpy as np


def auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute ROC AUC over all positive-negative pairs, or return None if a class is missing."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    if not (positives.size and negatives.size):
        return None
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))


def log_loss(probabilities: Sequence[float], labels: Sequence[int]) -> float:
    p = np.asarray(probabilities)
    labels = np.asarray(labels)
    return float(-np.log(np.where(labels == 1, p, 1 - p)).mean())


def holdout_mask(keys: Sequence[str], split: int, seed: int = 0) -> np.ndarray:
    """Return the holdout mask for a split: the first 10% of keys when sorted by hash."""
    sorted_keys = sorted(
        keys, key=lambda k: hashlib.md5(f"{seed}:{split}:{k}".encode()).hexdigest()
    )
    holdout_keys = set(sorted_keys[: math.ceil(len(sorted_keys) / 10)])
    return np.array([key in holdout_keys for key in keys])


def standardize(matrix: np.ndarray, reference: np.ndarray) -> np.ndarray:
    std = reference.std(axis=0)
    return (matrix - reference.mean(axis=0)) / np.where(std == 0, 1, std)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def logistic_probabilities(weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return sigmoid(matrix @ weights[:-1] + weights[-1])


def logistic_weights(
    matrix: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit L2-regularized logistic regression with damped Newton steps. The intercept is last."""
    design = np.column_stack([matrix, np.ones(len(matrix))])
    weights = np.zeros(design.shape[1])
    for _ in range(500):
        p = sigmoid(design @ weights)
        gradient = c * design.T @ (p - labels) + weights
        if np.abs(gradient).max() < 1e-8:
            return weights
        hessian = c * (design.T * (p * (1 - p))) @ design + np.eye(len(weights))
        weights = weights - np.linalg.solve(hessian, gradient) / 2
    raise AssertionError("The brute-force fit did not converge")


def naive_bayes_log_odds(
    matrix: np.ndarray, labels: np.ndarray, test_matrix: np.ndarray
) -> np.ndarray:
    def joint_log_likelihood(rows: np.ndarray) -> np.ndarray:
        probs = ((rows > 0).sum(axis=0) + 1) / (len(rows) + 2)
        return np.log(len(rows)) + np.log(
            np.where(test_matrix > 0, probs, 1 - probs)
        ).sum(axis=1)

    return joint_log_likelihood(matrix[labels == 1]) - joint_log_likelihood(
        matrix[labels == 0]
    )


def discriminant_log_odds(
    matrix: np.ndarray, labels: np.ndarray, test_matrix: np.ndarray
) -> np.ndarray:
    positives = matrix[labels == 1]
    negatives = matrix[labels == 0]
    residuals = np.vstack(
        [positives - positives.mean(axis=0), negatives - negatives.mean(axis=0)]
    )
    precision = np.linalg.pinv(residuals.T @ residuals / (len(matrix) - 2), 1e-10)
    weights = precision @ (positives.mean(axis=0) - negatives.mean(axis=0))
    midpoint = (positives.mean(axis=0) + negatives.mean(axis=0)) / 2
    return (test_matrix - midpoint) @ weights + np.log(len(positives) / len(negatives))


def boosted_log_odds(
    matrix: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    min_leaf_rows: int = 0,
    symmetric: bool = False,
) -> np.ndarray:
    """Fit boosted trees (learning rate 0.1, exhaustive split search) and return the log-odds."""
    log_odds = np.zeros(len(matrix))
    splits = [column > value for column in matrix.T for value in np.unique(column)]

    def score_leaf(mask: np.ndarray) -> float:
        return (p - labels)[mask].sum() ** 2 / ((p * (1 - p))[mask].sum() + 1)

    def compute_gain(leaf: np.ndarray, split: np.ndarray) -> float:
        children = leaf & split, leaf & ~split
        is_allowed = min(child.sum() for child in children) >= min_leaf_rows
        return is_allowed * (sum(map(score_leaf, children)) - score_leaf(leaf))

    def find_best_split(leaves: Sequence[np.ndarray]) -> np.ndarray:
        gains = [sum(compute_gain(leaf, split) for leaf in leaves) for split in splits]
        return splits[np.argmax(gains)] & (max(gains) > 1e-9)

    for _ in range(num_trees):
        p, leaves = sigmoid(log_odds), [np.ones(len(matrix), bool)]
        for _ in range(depth):
            best_splits = [
                find_best_split(leaves if symmetric else [leaf]) for leaf in leaves
            ]
            leaves = [
                leaf & side
                for leaf, split in zip(leaves, best_splits)
                for side in (split, ~split)
            ]
        for leaf in leaves:
            log_odds[leaf] += (
                0.1 * (labels - p)[leaf].sum() / ((p * (1 - p))[leaf].sum() + 1)
            )
    return log_odds


def elimination_rounds(
    matrix: np.ndarray, labels: np.ndarray, names: Sequence[str]
) -> list[tuple]:
    """Return the column indices and weights for each round of recursive feature elimination."""
    selected, rounds = list(range(len(names))), []
    while not rounds or len(rounds[-1][0]) > 1:
        weights = logistic_weights(matrix[:, selected], labels)
        rounds.append((selected, weights))
        ranked = sorted(
            (-round(abs(w), 6), names[i], i) for i, w in zip(selected, weights)
        )
        selected = [i for *_, i in ranked[: math.ceil(len(selected) / 2)]]
    return rounds


def trim(values: Sequence[float]) -> tuple[int, np.ndarray]:
    """Repeat three-sigma clipping. Return how many passes removed outliers, and the inliers."""
    inliers, passes = np.asarray(values), 0
    while inliers.size and inliers.min() < inliers.max():
        is_inlier = np.abs(inliers - inliers.mean()) < (3 - 1e-9) * inliers.std()
        if is_inlier.all():
            break
        inliers, passes = inliers[is_inlier], passes + 1
    return passes, inliers


def squared_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.array([np.square(candidates - query).sum(axis=1) for query in queries])
