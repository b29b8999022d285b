"""Feature selection job: read the CSV exports and write tables with only the selected features."""

import logging
from dataclasses import replace

from sidewise.ml.classifier import TrainingSet
from sidewise.ml.elimination import EliminationResult, eliminate_features
from sidewise.ml.encoding import FeatureEncoder
from sidewise.ml.preparation import Standardizer
from sidewise.operators.holdouts import HOLDOUTS
from sidewise.operators.splits import exclude_mode, with_label
from sidewise.plans.project import Project
from sidewise.schema import TEST, TRAIN
from sidewise.session import cached, materialize
from sidewise.sources.exports import load_exports
from sidewise.sources.stored import store_tables

log = logging.getLogger(__name__)


def select_features(
    project: Project, num_holdouts: int = HOLDOUTS
) -> EliminationResult:
    """Run recursive feature elimination and keep the subset with the best cross-validation score.

    Hero and game mode vocabularies are fitted on the exported training matches, labeled or not.
    The key and unscaled selected features are written to ``train`` and ``test`` in
    ``data/selected``, in the same column order. The ``feature_selection`` report records the
    elimination result for each feature.
    """
    exports = load_exports(project.raw)
    encoder = FeatureEncoder().fit(exclude_mode(exports.train_features))
    train_table = encoder.feature_table(with_label(exclude_mode(exports.train)))
    train_table = replace(train_table, rows=materialize(train_table.rows))
    training_set = TrainingSet.of(train_table.rows, num_holdouts)
    training_set.require_both_classes()

    scaler = Standardizer().fit(training_set.rows)
    feature_names = [train_table.names[position] for position in scaler.kept_positions]
    with cached(scaler.transform(training_set.rows)) as scaled_df:
        result = eliminate_features(
            replace(training_set, rows=scaled_df, width=len(feature_names)),
            feature_names,
        )

    selected = set(result.selected)
    tables = {TRAIN: train_table, TEST: encoder.feature_table(exports.test)}
    output_tables = {
        split: table.keep(names=selected).to_wide().drop("label")
        for split, table in tables.items()
    }
    store_tables(project.selected, output_tables)
    project.report("feature_selection").replace(result.to_frame(project.spark))
    log.info(
        "Kept %d of %d features in %s",
        len(selected),
        len(feature_names),
        project.selected.path,
    )
    return result
