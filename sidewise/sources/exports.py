"""Read and write the three wide CSV exports, each a file or a directory of parts with headers."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, LongType, StructField, StructType

from sidewise.schema import (
    MATCH_KEY,
    MATCH_SCHEMA,
    OUTCOME_COLUMN,
    PLAYER_SCALARS,
    PLAYER_SCHEMA,
    TARGETS_SCHEMA,
)
from sidewise.session import map_concurrently
from sidewise.sources.keyed_csv import csv_header, csv_writer, read_csv
from sidewise.sources.locations import Location

EXPORT_TABLES = ("train_features", "train_targets", "test_features")


class Exports(NamedTuple):
    """The three exported tables, unmodified."""

    train_features: DataFrame
    train_targets: DataFrame
    test: DataFrame

    @property
    def train(self) -> DataFrame:
        """The training features inner-joined with their deduplicated outcomes."""
        return (
            self.train_targets.select(MATCH_KEY, OUTCOME_COLUMN)
            .distinct()
            .join(self.train_features, MATCH_KEY)
        )


def load_exports(input_dir: Location) -> Exports:
    """Read ``train_features.csv``, ``train_targets.csv`` and ``test_features.csv``.

    Columns may appear in any order. Types are resolved by column name to avoid a schema
    inference scan. Unknown columns are read as doubles.
    """

    def read_export(table_name: str) -> DataFrame:
        export = input_dir / f"{table_name}.csv"
        if not export.exists():
            raise FileNotFoundError(f"The export {export.path} does not exist")
        columns = csv_header(input_dir.spark, export.path)
        schema = StructType(
            [StructField(column, _get_column_type(column)) for column in columns]
        )
        return read_csv(
            input_dir.spark, export.path, schema, multiline=export.is_folder()
        )

    return Exports(*map_concurrently(input_dir.spark, read_export, EXPORT_TABLES))


def write_exports(tables: Mapping[str, DataFrame], output_dir: Location) -> None:
    """Write each table to a ``<name>.csv`` directory of part files with headers."""

    def write_export(table_name: str) -> None:
        csv_writer(tables[table_name]).save((output_dir / f"{table_name}.csv").path)

    map_concurrently(output_dir.spark, write_export, tables)


def _get_column_type(column: str) -> DataType:
    _, _, player_field = column.partition("_")
    if player_field in PLAYER_SCALARS:
        return PLAYER_SCHEMA[player_field].dataType
    for schema in (MATCH_SCHEMA, TARGETS_SCHEMA):
        if column in schema.names:
            return schema[column].dataType
    return LongType() if column.endswith("_len") else DoubleType()
