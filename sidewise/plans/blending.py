"""Blending job: average selected runs from a predictions directory into a new run."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from sidewise.operators.blending import (
    BLEND_MODELS,
    BLEND_TAG,
    get_best_runs,
    file_values,
    get_latest_files,
    average_values_by_key,
    runs_in,
)
from sidewise.plans.features import FeatureSet
from sidewise.plans.project import Project
from sidewise.schema import MATCH_KEY
from sidewise.session import materialize
from sidewise.sources.submissions import list_runs, read_runs, write_run

log = logging.getLogger(__name__)


class BlendResult(NamedTuple):
    """The output file name and blended ``rows``, each with a ``models_used`` count."""

    file_name: str
    rows: DataFrame


def blend_latest(
    project: Project,
    models: Sequence[str] = BLEND_MODELS,
    keys: DataFrame | None = None,
    single_file: bool = False,
) -> BlendResult:
    """Blend the latest run of each model without reading older runs.

    The output has one row per row of ``keys``, which defaults to the current test matches.
    """
    latest_files = get_latest_files(list_runs(project.submissions), models)
    missing_models = [
        model for model, file_name in latest_files.items() if file_name is None
    ]
    if missing_models:
        raise FileNotFoundError(
            f"No run of {', '.join(missing_models)} in {project.submissions.path}"
        )
    return blend_files(
        project, list(latest_files.values()), keys, single_file=single_file
    )


def blend_best(
    project: Project,
    leaderboard: DataFrame,
    num_models: int = 3,
    keys: DataFrame | None = None,
    predictions: DataFrame | None = None,
    single_file: bool = False,
) -> BlendResult:
    """Blend the top models by public score, using the best run of each.

    Runs come from ``predictions`` if provided, otherwise from the project's submissions directory.
    The selected runs are written to the ``leaderboard_choice`` report.
    """
    runs = (
        list_runs(project.submissions) if predictions is None else runs_in(predictions)
    )
    report = project.report("leaderboard_choice")
    report.replace(get_best_runs(runs, leaderboard, num_models))
    best_runs = sorted(report.read().collect())
    for run in best_runs:
        log.info("Blending %s, which scored %s", run.file_name, run.public_score)
    return blend_files(
        project, [run.file_name for run in best_runs], keys, predictions, single_file
    )


def blend_files(
    project: Project,
    file_names: Sequence[str],
    keys: DataFrame | None = None,
    predictions: DataFrame | None = None,
    single_file: bool = False,
) -> BlendResult:
    """Write the unweighted mean of the given runs as a new run.

    A run with conflicting probabilities for a key is excluded from that key's mean. Conflicts
    are written to the ``blend_conflicts`` report.
    """
    if keys is None:
        keys = FeatureSet.current(project).read("test_features")
    if predictions is None:
        predictions = read_runs(project.submissions, file_names)
    values_df = materialize(file_values(predictions, file_names))

    conflicts = values_df.select(explode("conflicts").alias("file_name"), MATCH_KEY)
    project.report("blend_conflicts").replace(conflicts)
    if num_conflicts := conflicts.count():
        log.warning(
            "Skipped %d conflicting predictions; see the report blend_conflicts",
            num_conflicts,
        )

    blended_df = average_values_by_key(
        keys.select(MATCH_KEY).join(values_df, MATCH_KEY, "left")
    )
    file_name = write_run(
        blended_df, project.submissions, BLEND_TAG, single_file=single_file
    )
    log.info("Wrote %s", (project.submissions / file_name).path)
    return BlendResult(file_name, blended_df)
