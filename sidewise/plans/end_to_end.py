"""Resumable end-to-end pipeline from raw match files to a blended prediction file."""

import hashlib
from collections.abc import Mapping

from sidewise.ml.classifier import Classifier
from sidewise.ml.presets import presets
from sidewise.operators.blending import BLEND_MODELS, BLEND_TAG
from sidewise.plans.blending import blend_files
from sidewise.plans.features import FeatureSet, build_features
from sidewise.plans.project import Project
from sidewise.plans.training import train_models, training_step
from sidewise.sources.match_files import fingerprint_raw_files


def run_pipeline(
    project: Project,
    models: Mapping[str, Classifier] | None = None,
    num_holdouts: int = 0,
    single_file: bool = False,
) -> dict[str, str]:
    """Build features, train models and blend predictions. Return the file name for each tag.

    Completed steps are skipped. Features are reused if the raw files are unchanged, a model's
    predictions if its features and settings are unchanged, and the blend if its input files are
    unchanged.
    """
    models = presets(*BLEND_MODELS) if models is None else models
    feature_set = FeatureSet.find(project)
    if feature_set is None or feature_set.source != fingerprint_raw_files(project.raw):
        feature_set = build_features(project)

    completed_steps = _get_completed_steps(project, feature_set)
    steps = {
        tag: training_step(tag, model, num_holdouts) for tag, model in models.items()
    }
    pending_models = {
        tag: model for tag, model in models.items() if steps[tag] not in completed_steps
    }
    if pending_models:
        runs = train_models(
            project, pending_models, num_holdouts, single_file=single_file
        )
        completed_steps |= {steps[run.model]: run.file_name for run in runs}
    files_by_tag = {tag: completed_steps[steps[tag]] for tag in models}

    input_files = sorted(files_by_tag.values())
    blend_step = (
        f"{BLEND_TAG}-{hashlib.sha256(' '.join(input_files).encode()).hexdigest()}"
    )
    if blend_step not in completed_steps:
        completed_steps[blend_step] = blend_files(
            project, input_files, single_file=single_file
        ).file_name
        feature_set.record_run(blend_step, completed_steps[blend_step])
    return files_by_tag | {BLEND_TAG: completed_steps[blend_step]}


def _get_completed_steps(project: Project, feature_set: FeatureSet) -> dict[str, str]:
    """Map each step run on this feature set to its output file, if the file still exists."""
    runs = feature_set.recorded_runs()
    return {
        step: name
        for step, name in runs.items()
        if (project.submissions / name).exists()
    }
