"""Document scoring by co-training (Blum and Mitchell, 1998).

One classifier uses only document content and the other only page metadata. Both are first trained
on a bounded sample of labelled documents. In each round they score the whole corpus, and each one's
most confident predictions become pseudo-labels for the other. Part of the sample is held out to
calibrate both classifiers and fit their ensemble weights for the final score.

Each classifier is a logistic regression on all features significantly associated with the label.
Feature selection runs in Spark, so only a sparse matrix with a bounded row count is collected for
fitting. Duplicate texts are not independent evidence, so they count as a single training example.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from sidewise.functions.arrays import constant_array
from sidewise.llm.batches import make_arrow_udf, sizes_to_offsets, segment_sums
from sidewise.llm.documents import ID
from sidewise.llm.views import TEXT_HASH, VIEWS, build_document_views
from sidewise.operators.groups import top_n_per_group
from sidewise.session import materialize

# Up to this many top rows per group are selected within each task before the shuffle.
MAX_PSEUDO_LABELS = 1000
_CALIBRATION_MODULUS = 4


class Classifier(NamedTuple):
    """A linear model whose log-odds are ``bias`` plus the ``weights`` of a row's ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class ViewEnsemble(NamedTuple):
    """The model for one target: a calibrated classifier per view and blend weights (bias last)."""

    classifiers: Mapping[str, Classifier]
    blend: np.ndarray


@dataclass(frozen=True)
class CoTraining:
    """Co-trains models for the binary label columns ``targets``, sharing passes over the data.

    ``metadata`` lists the document columns used by the metadata view. Training uses the
    ``max_labelled`` distinct labelled texts with the smallest id hashes. In each of ``rounds``
    rounds, each view pseudo-labels up to ``picks`` more texts per class, provided the predicted
    class has a probability of at least ``confidence``.
    """

    targets: Sequence[str] = ("quality",)
    metadata: Sequence[str] = ("source", "lang", "n_chars")
    max_labelled: int = 10_000
    rounds: int = 2
    picks: int = 250
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not 0 < self.picks <= MAX_PSEUDO_LABELS:
            raise ValueError(
                f"A round picks 1 to {MAX_PSEUDO_LABELS} documents per view and class"
            )

    def score(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and, per target, the ensemble probability ``<target>_score``
        and the per-view probabilities ``<target>_content`` and ``<target>_metadata``.

        Null labels, conflicting labels and labels for unknown documents are ignored, and duplicate
        labels count once. Rows with a null id are scored but excluded from training, and duplicate
        rows get identical scores. With no labels, every probability is 0.5. Ties in confidence are
        broken by a hash of the id. Labelled duplicates of a text count once, using the majority
        label and the metadata of the document with the smallest id.
        """
        views = materialize(build_document_views(docs, self.metadata))
        log_odds = _log_odds(self.fit(views, labels)).items()
        return views.select(
            ID, *(_sigmoid(logit).alias(name) for name, logit in log_odds)
        )

    def fit(self, views: DataFrame, labels: DataFrame) -> dict[str, ViewEnsemble]:
        """Fit one ensemble per target on the output of ``build_document_views``."""
        examples = materialize(self._labelled_lessons(views, labels))
        ensembles = self._learn(examples)
        for _ in range(self.rounds):
            examples = examples.unionByName(
                materialize(self.pseudo_labels(views, ensembles, examples))
            )
            ensembles = self._learn(examples)
        return ensembles

    def pseudo_labels(
        self,
        views: DataFrame,
        verdicts: Mapping[str, ViewEnsemble],
        examples: DataFrame,
    ) -> DataFrame:
        """Pseudo-label each view's unseen texts with the other view's most confident predictions."""
        log_odds = _log_odds(verdicts)
        predictions = [
            struct(
                lit(target).alias("target"),
                lit(student).alias("view"),
                (log_odds[f"{target}_{teacher}"] > 0).cast("int").alias("label"),
                _sigmoid(F.abs(log_odds[f"{target}_{teacher}"])).alias("confidence"),
            )
            for target in self.targets
            for teacher, student in zip(VIEWS, reversed(VIEWS))
        ]
        example_key = [TEXT_HASH, "target", "view"]
        candidates = (
            views.select(ID, TEXT_HASH, inline(array(*predictions)))
            .filter(col(ID).isNotNull() & (col("confidence") >= self.confidence))
            .join(broadcast(examples.select(*example_key)), example_key, "anti")
        )
        # Round the confidence so that the longest texts do not dominate the selection.
        order = [F.round("confidence", 2).desc(), xxhash64(ID)]
        deduplicated = top_n_per_group(candidates, example_key, [*order, "label"])
        selected = top_n_per_group(
            deduplicated, ["target", "view", "label"], [*order, TEXT_HASH], self.picks
        )
        return _join_features(
            selected.drop("confidence").withColumn("held", lit(False)), views
        )

    def _labelled_lessons(self, views: DataFrame, labels: DataFrame) -> DataFrame:
        """Build one example per sampled text, target and view. ``held`` flags calibration rows."""
        binary_labels = {
            target: (col(target).cast("int") > 0).cast("int") for target in self.targets
        }
        consistent_labels = [
            when(F.min(v) == F.max(v), F.min(v)).alias(name)
            for name, v in binary_labels.items()
        ]
        positive_rates = {target: avg(target) for target in self.targets}
        majority_labels = [
            when(p != 0.5, (p > 0.5).cast("int")).alias(name)
            for name, p in positive_rates.items()
        ]
        sample = (
            labels.groupBy(ID)
            .agg(*consistent_labels)
            .dropna(how="all", subset=list(self.targets))
            .join(views.select(ID, TEXT_HASH).distinct(), ID)
            .groupBy(TEXT_HASH)
            .agg(F.min(ID).alias(ID), *majority_labels)
            .dropna(how="all", subset=list(self.targets))
            .orderBy(xxhash64(ID), TEXT_HASH)
            .limit(self.max_labelled)
            .unpivot([ID, TEXT_HASH], list(self.targets), "target", "label")
            .dropna()
            .withColumn("view", explode(constant_array(VIEWS, "string")))
            .withColumn("held", pmod(xxhash64(ID), _CALIBRATION_MODULUS) == 0)
        )
        return _join_features(sample, views)

    def _learn(self, examples: DataFrame) -> dict[str, ViewEnsemble]:
        selected_features = {pair: [] for pair in product(self.targets, VIEWS)}
        for target, view, feature in sorted(self._telling_features(examples).collect()):
            selected_features[target, view].append(feature)
        feature_ids = np.array(
            sorted(set().union(*selected_features.values())), np.int32
        )
        filter_udf = make_arrow_udf(
            partial(_filter_features, features=feature_ids), pa.list_(pa.int32())
        )
        table = (
            examples.withColumn("features", filter_udf("features"))
            .toArrow()
            .sort_by(TEXT_HASH)
        )
        return {
            target: _fit_ensemble(
                table.filter(pc.field("target") == target),
                {
                    view: np.array(selected_features[target, view], np.int32)
                    for view in VIEWS
                },
            )
            for target in self.targets
        }

    def _telling_features(self, examples: DataFrame) -> DataFrame:
        """Select the features that pass a likelihood-ratio test for each target and view."""
        total_sentinel = -1
        counts = (
            examples.filter(~col("held"))
            .withColumn("feature", explode(array_append("features", total_sentinel)))
            .groupBy("target", "view", "feature")
            .agg(F.sum("label").alias("yes"), count("*").alias("seen"))
        )
        positives = col("yes")
        support = col("seen")
        view_window = Window.partitionBy("target", "view")
        total_positives = F.max(positives).over(view_window)
        total_rows = F.max(support).over(view_window)

        def log_likelihood(successes: Column, trials: Column) -> Column:
            outcomes = successes, trials - successes
            return sum(when(n > 0, n * log(n / trials)).otherwise(0) for n in outcomes)

        split_log_likelihood = log_likelihood(positives, support) + log_likelihood(
            total_positives - positives, total_rows - support
        )
        gain = (
            split_log_likelihood
            - log_likelihood(total_positives, total_rows)
            - log(total_rows)
        )
        significant = (
            counts.filter(support > 1).withColumn("gain", gain).filter(col("gain") > 0)
        )
        return significant.select("target", "view", "feature")


def _join_features(examples: DataFrame, views: DataFrame) -> DataFrame:
    """Join a bounded set of examples to their documents' features in the corresponding view."""
    features = coalesce(*(when(col("view") == view, col(view)) for view in VIEWS))
    joined = views.join(broadcast(examples), [ID, TEXT_HASH])
    return joined.groupBy(*examples.columns).agg(F.max(features).alias("features"))


class _Sparse(NamedTuple):
    """A compressed sparse row (CSR) matrix, with row ``offsets`` into ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float
    width: int

    @classmethod
    def of(cls, dense: np.ndarray) -> "_Sparse":
        n_rows, width = dense.shape
        columns = np.tile(np.arange(width), n_rows)
        return cls(np.arange(n_rows + 1) * width, columns, dense.ravel(), width)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's weighted sum. The last weight is the bias."""
        return (
            segment_sums(self.values * weights[self.columns], self.offsets)
            + weights[-1]
        )

    def totals(self, row_weights: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``margins``: weighted column sums, then the sum for the bias."""
        weighted_values = self.values * np.repeat(row_weights, np.diff(self.offsets))
        return np.append(
            np.bincount(self.columns, weighted_values, self.width), row_weights.sum()
        )


def _fit_ensemble(
    examples: pa.Table, features: Mapping[str, np.ndarray]
) -> ViewEnsemble:
    """Fit a classifier per view, calibrate on held-out rows (Platt, 1999), then blend the views."""
    classifiers, calibrated_margins = {}, []
    for view in VIEWS:
        view_examples = examples.filter(pc.field("view") == view)
        labels, is_holdout = (
            view_examples["label"].to_numpy(),
            view_examples["held"].to_numpy(),
        )
        feature_lists = view_examples["features"].combine_chunks()
        x_train, x_holdout = (
            _build_indicator_matrix(feature_lists.filter(m), features[view])
            for m in (~is_holdout, is_holdout)
        )
        weights = _fit_logistic(
            x_train, labels[~is_holdout], np.zeros(x_train.width + 1)
        )
        margins = x_holdout.margins(weights)
        slope, intercept = _fit_logistic(
            _Sparse.of(margins[:, None]), labels[is_holdout], np.array([1.0, 0.0])
        )
        weights = slope * weights
        classifiers[view] = Classifier(
            features[view], weights[:-1], weights[-1] + intercept
        )
        calibrated_margins.append(slope * margins + intercept)
    equal_weights = np.append(np.full(len(VIEWS), 1 / len(VIEWS)), 0.0)
    x_blend = _Sparse.of(np.column_stack(calibrated_margins))
    return ViewEnsemble(
        classifiers, _fit_logistic(x_blend, labels[is_holdout], equal_weights)
    )


def _fit_logistic(matrix: _Sparse, labels: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Fit weights (bias last) minimising log loss plus half the squared L2 distance to ``prior``.

    The Newton steps use only Hessian-vector products, so nothing is quadratic in the feature count.
    """

    def loss(weights: np.ndarray) -> float:
        margins = matrix.margins(weights)
        delta = weights - prior
        return (np.logaddexp(0, margins) - labels * margins).sum() + delta @ delta / 2

    def apply_hessian(variances: np.ndarray, direction: np.ndarray) -> np.ndarray:
        return matrix.totals(variances * matrix.margins(direction)) + direction

    weights, step = prior, np.inf
    while np.abs(step).max() > 1e-6:
        predicted = np.exp(-np.logaddexp(0, -matrix.margins(weights)))
        gradient = matrix.totals(predicted - labels) + weights - prior
        step = _solve_conjugate_gradient(
            partial(apply_hessian, predicted * (1 - predicted)), gradient
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, to a relative residual of 1%."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    error = initial_error = rhs @ rhs
    while error > 1e-4 * initial_error:
        matvec_result = matvec(direction)
        step_size = error / (direction @ matvec_result)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_result
        error, prev_error = residual @ residual, error
        direction = residual + error / prev_error * direction
    return solution


def _positions(lists: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``features`` of the matching list elements, and per-list offsets."""
    indices = pc.index_in(lists.flatten(), pa.array(features)).fill_null(-1).to_numpy()
    matched = np.flatnonzero(indices >= 0)
    return indices[matched], matched.searchsorted(
        sizes_to_offsets(pc.list_value_length(lists))
    )


def _filter_features(lists: pa.Array, features: np.ndarray) -> pa.Array:
    indices, offsets = _positions(lists, features)
    return pa.ListArray.from_arrays(offsets, features[indices])


def _build_indicator_matrix(lists: pa.Array, features: np.ndarray) -> _Sparse:
    indices, offsets = _positions(lists, features)
    return _Sparse(offsets, indices.astype(np.intp), 1.0, len(features))


def _classify(*columns: pa.Array, verdicts: Mapping[str, ViewEnsemble]) -> pa.Array:
    log_odds = {}
    for (target, ensemble), (view, feature_lists) in product(
        verdicts.items(), zip(VIEWS, columns)
    ):
        features, weights, bias = ensemble.classifiers[view]
        indices, offsets = _positions(feature_lists, features)
        log_odds[f"{target}_{view}"] = pa.array(
            bias + segment_sums(weights[indices], offsets)
        )
    return pa.StructArray.from_arrays(list(log_odds.values()), list(log_odds))


def _log_odds(verdicts: Mapping[str, ViewEnsemble]) -> dict[str, Column]:
    """Return each target's ensemble and per-view log-odds, keyed by output column name."""
    return_type = pa.struct(
        {f"{t}_{view}": pa.float64() for t, view in product(verdicts, VIEWS)}
    )
    predictions = make_arrow_udf(partial(_classify, verdicts=verdicts), return_type)(
        *VIEWS
    )
    columns = {}
    for target, ensemble in verdicts.items():
        *weights, bias = ensemble.blend.tolist()
        view_log_odds = {
            f"{target}_{view}": predictions[f"{target}_{view}"] for view in VIEWS
        }
        blended = sum(
            (w * logit for w, logit in zip(weights, view_log_odds.values())), lit(bias)
        )
        columns |= {f"{target}_score": blended, **view_log_odds}
    return columns


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
