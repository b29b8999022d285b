"""Feature job: build and store feature and label tables from raw match files."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sidewise.ml.encoding import FeatureEncoder
from sidewise.operators.catalog import (
    FeatureTable,
    catalog_to_frame,
    catalog_from_frame,
)
from sidewise.operators.domains import (
    compare_heroes,
    compare_modes,
    domain_counts,
    hero_domains,
    mode_domain,
)
from sidewise.operators.screening import validate_lines
from sidewise.operators.splits import (
    exclude_mode,
    filter_split,
    union_splits,
    with_label,
)
from sidewise.plans.project import Project
from sidewise.schema import MATCH_KEY, OUTCOME_COLUMN, TEST, TRAIN
from sidewise.session import map_concurrently, materialize, run_concurrently
from sidewise.sources.locations import Location
from sidewise.sources.match_files import fingerprint_raw_files, read_match_lines
from sidewise.sources.stored import CommitLog
from sidewise.sources.tables import write_wide_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSet:
    """The output tables of one feature job run, committed atomically.

    ``train_features``, ``test_features``  key and ``features``, with the same schema in both
    ``catalog``                            the name and family of each element of ``features``
    ``labels``                             key and 0/1 training ``label``, null if unknown
    ``raw_train``, ``raw_test``            all accepted matches in wide format, for all game modes
    ``quarantine``                         rejected lines and their rejection reasons

    The last three exist only if the feature set was built from raw files.
    """

    folder: Location
    source: str

    @classmethod
    def find(cls, project: Project) -> "FeatureSet | None":
        """Return the project's latest committed feature set, or ``None`` if there is none."""
        commits = CommitLog(project.processed).commits()
        return cls(commits[-1].folder, commits[-1].label) if commits else None

    @classmethod
    def current(cls, project: Project) -> "FeatureSet":
        """Return the project's latest committed feature set, or raise ``FileNotFoundError``."""
        feature_set = cls.find(project)
        if feature_set is None:
            raise FileNotFoundError(
                f"No features have been built in {project.processed.path}"
            )
        return feature_set

    def read(self, table_name: str) -> DataFrame:
        """Read a table by name."""
        return self.folder.spark.read.parquet((self.folder / table_name).path)

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the given tables concurrently."""
        map_concurrently(
            self.folder.spark,
            lambda name: write_wide_table(tables[name], (self.folder / name).path),
            tables,
        )

    def feature_table(self) -> FeatureTable:
        """Return the features of both splits with their catalog."""
        features_df = union_splits(
            self.read("train_features"), self.read("test_features")
        )
        return FeatureTable(features_df, catalog_from_frame(self.read("catalog")))

    def record_run(self, step: str, file_name: str) -> None:
        """Write a marker recording that a step produced a prediction file from this feature set."""
        (self.folder / "_runs" / f"{file_name}@{step}").touch()

    def recorded_runs(self) -> dict[str, str]:
        """Return the latest prediction file each step produced from this feature set."""
        markers = (name.split("@") for name in (self.folder / "_runs").names())
        return {step: file_name for file_name, step in markers}


def build_features(
    project: Project, strict: bool = False, encoder: FeatureEncoder | None = None
) -> FeatureSet:
    """Build a new feature set from the project's raw files, replacing the current one.

    Rejected lines are quarantined. If ``strict`` is true, an invalid line fails the job instead.
    """
    lines = read_match_lines(project.raw)
    fingerprint = fingerprint_raw_files(project.raw)
    with (
        Location.temporary(project.spark, "screening") as scratch_dir,
        CommitLog(project.processed).commit(fingerprint) as output_dir,
    ):
        validation = validate_lines(lines, strict, stage=(scratch_dir / "parsed").path)
        feature_set = FeatureSet(output_dir, fingerprint)
        wide_df = validation.matches
        feature_set.write(
            {
                "quarantine": validation.rejected,
                "raw_train": filter_split(wide_df, TRAIN),
                "raw_test": filter_split(wide_df, TEST).drop(OUTCOME_COLUMN),
            }
        )
        train_df = feature_set.read("raw_train")
        test_df = feature_set.read("raw_test")
        run_concurrently(
            project.spark,
            lambda: _report_category_coverage(project, train_df, test_df),
            lambda: _write_features(feature_set, train_df, test_df, encoder),
        )
    return feature_set


def store_features(
    project: Project,
    train_df: DataFrame,
    test_df: DataFrame,
    encoder: FeatureEncoder | None = None,
) -> FeatureSet:
    """Build and store a new feature set from match DataFrames in nested or wide format."""
    with CommitLog(project.processed).commit("tables") as output_dir:
        feature_set = FeatureSet(output_dir, "tables")
        _write_features(feature_set, train_df, test_df, encoder)
    return feature_set


def _write_features(
    feature_set: FeatureSet,
    train_df: DataFrame,
    test_df: DataFrame,
    encoder: FeatureEncoder | None,
) -> None:
    train_df = exclude_mode(train_df)
    encoder_model = (encoder or FeatureEncoder()).fit(union_splits(train_df, test_df))
    feature_set.write(
        {
            "train_features": encoder_model.transform(train_df),
            "test_features": encoder_model.transform(test_df),
            "catalog": catalog_to_frame(train_df.sparkSession, encoder_model.catalog),
            "labels": with_label(train_df).select(MATCH_KEY, "label"),
        }
    )


def _report_category_coverage(
    project: Project, train_df: DataFrame, test_df: DataFrame
) -> None:
    """Report hero and game mode coverage between train and test. Mismatches only log a warning."""
    matches = union_splits(exclude_mode(train_df), test_df)
    counts = materialize(domain_counts(matches, hero_domains(matches) | mode_domain()))
    checks = {
        "hero_domains": (compare_heroes(counts), "is_equal"),
        "mode_domain": (compare_modes(counts), "is_subset"),
    }

    def write_report(name: str) -> None:
        results_df, status_column = checks[name]
        project.report(name).replace(results_df)
        for row in project.report(name).read().collect():
            level = logging.INFO if row[status_column] else logging.WARNING
            log.log(level, "Train against test, %s: %s", name, row.asDict())

    map_concurrently(project.spark, write_report, checks)
