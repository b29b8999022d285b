"""Match ingestion from JSON Lines files, CSV exports and incremental batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sidewise.functions import sql
from sidewise.operators.records import MATCH_FEATURES
from sidewise.operators.rosters import NestedPlayerLayout
from sidewise.operators.screening import validate_lines
from sidewise.operators.splits import union_splits
from sidewise.plans.merging import MatchStore, split_into_batches
from sidewise.queries.inputs import (
    create_scratch_folder,
    create_project_with_exports,
    create_project_with_raw_files,
)
from sidewise.schema import MATCH_KEY, OUTCOME_COLUMN
from sidewise.session import repartition_small_scan
from sidewise.sources.exports import load_exports
from sidewise.sources.match_files import read_match_lines
from sidewise.sources.stored import StoredTable, store_tables
from sidewise.sources.tables import read_table

NUM_MERGE_BATCHES = 3


def audit_match_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each raw line and quarantine the rejected lines."""
    validation = validate_lines(
        repartition_small_scan(read_table(spark, data_dir, "match_lines"))
    )
    StoredTable(create_scratch_folder(spark, "quarantine")).replace(validation.rejected)
    return validation.verdicts


def ingest_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON Lines files of both splits and summarize each valid match."""
    return _load_valid_matches(spark, data_dir).select(
        "split", MATCH_KEY, *dict(MATCH_FEATURES), OUTCOME_COLUMN
    )


def raw_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matches from the JSON Lines files to one wide table and read it back."""
    wide_matches = _load_valid_matches(spark, data_dir)
    return store_tables(
        create_scratch_folder(spark, "raw-table"), {"matches": wide_matches}
    )["matches"]


def scan_keyed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three CSV exports and union the train matches that have a target with the test matches."""
    exports = load_exports(
        create_project_with_exports(spark, data_dir, "csv-exports").raw
    )
    return union_splits(exports.train, exports.test)


def merge_match_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw lines in batches and summarize the latest version of each match."""
    store = MatchStore(create_scratch_folder(spark, "match-store"))
    batches = split_into_batches(
        read_table(spark, data_dir, "match_lines"), NUM_MERGE_BATCHES
    )
    for batch_id, lines in enumerate(batches):
        store.merge(lines, batch_id)
    latest_matches = store.matches.read(
        "game_time",
        "game_mode",
        expr(sql.length("chat")).alias("chat_len"),
        expr(NestedPlayerLayout().difference("gold")).alias("gold_diff"),
        f"targets.{OUTCOME_COLUMN}",
    )
    leading_columns = ["split", MATCH_KEY, "line_id", "exported_at"]
    return latest_matches.select(
        *leading_columns, *latest_matches.drop(*leading_columns).columns
    )


def _load_valid_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    project = create_project_with_raw_files(spark, data_dir, "ingestion")
    validation = validate_lines(read_match_lines(project.raw))
    project.report("quarantine").replace(validation.rejected)
    return validation.matches
