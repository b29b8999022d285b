"""Command-line interface for running one job or the full pipeline on a project directory."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sidewise.ml.encoding import FeatureEncoder
from sidewise.ml.presets import PRESETS, presets
from sidewise.operators.blending import BLEND_MODELS
from sidewise.operators.holdouts import HOLDOUTS
from sidewise.plans.blending import blend_best, blend_latest
from sidewise.plans.end_to_end import run_pipeline
from sidewise.plans.features import build_features
from sidewise.plans.project import Project
from sidewise.plans.selection import select_features
from sidewise.plans.training import DEFAULT_MODELS, train_models
from sidewise.session import create_session
from sidewise.sources.keyed_csv import read_csv


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, reusing the active Spark session if there is one."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sidewise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session(options.master)
    options.job(Project(spark, options.root), options)


def _features(project: Project, options: argparse.Namespace) -> None:
    build_features(
        project, options.strict, FeatureEncoder.legacy() if options.legacy else None
    )


def _run_select_command(project: Project, options: argparse.Namespace) -> None:
    select_features(project, options.holdouts)


def _run_train_command(project: Project, options: argparse.Namespace) -> None:
    models = presets(*options.models)
    train_models(project, models, options.holdouts, single_file=options.single_file)


def _blend(project: Project, options: argparse.Namespace) -> None:
    if options.leaderboard:
        leaderboard = read_csv(project.spark, options.leaderboard)
        blend_best(project, leaderboard, single_file=options.single_file)
    else:
        blend_latest(project, options.models, single_file=options.single_file)


def _run_pipeline_command(project: Project, options: argparse.Namespace) -> None:
    run_pipeline(
        project, presets(*options.models), options.holdouts, options.single_file
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("root", help="the project folder")
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    output = argparse.ArgumentParser(add_help=False, parents=[common])
    output.add_argument(
        "--single-file",
        action="store_true",
        help="write plain files instead of folders of parts",
    )

    parser = argparse.ArgumentParser(
        prog="sidewise", description="Predict who wins a match."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    features = jobs.add_parser(
        "features", parents=[common], help="raw files to feature tables"
    )
    features.add_argument(
        "--strict", action="store_true", help="fail on an invalid line"
    )
    features.add_argument(
        "--legacy", action="store_true", help="keep the gaps of older tables"
    )
    features.set_defaults(job=_features)

    select = jobs.add_parser(
        "select", parents=[common], help="CSV exports to the best features"
    )
    select.add_argument(
        "--holdouts", type=int, default=HOLDOUTS, help="default: %(default)s"
    )
    select.set_defaults(job=_run_select_command)

    train = jobs.add_parser(
        "train", parents=[output], help="feature tables to prediction files"
    )
    train.set_defaults(job=_run_train_command, models=DEFAULT_MODELS, holdouts=HOLDOUTS)

    blend = jobs.add_parser(
        "blend", parents=[output], help="prediction files to their mean"
    )
    model_group = blend.add_mutually_exclusive_group()
    model_group.add_argument(
        "--models", nargs="+", help="blend the newest run of each of these"
    )
    model_group.add_argument(
        "--leaderboard",
        help="blend the three best models in a CSV of file_name and public_score",
    )
    blend.set_defaults(job=_blend, models=BLEND_MODELS)

    run = jobs.add_parser(
        "run", parents=[output], help="all three, resuming a stopped run"
    )
    run.set_defaults(job=_run_pipeline_command, models=BLEND_MODELS, holdouts=0)

    for job in (train, run):
        job.add_argument(
            "--models", nargs="+", choices=PRESETS, help="default: %(default)s"
        )
        job.add_argument(
            "--holdouts", type=int, help="0 skips validation; default: %(default)s"
        )
    return parser
