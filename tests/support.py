"""Helpers for building test DataFrames and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any, NoReturn

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, raise_error, when

from sidewise.schema import MATCH_KEY
from sidewise.sources.tables import create_local_dataframe

NAN = float("nan")


class Tables:
    """A directory of Parquet tables, each registered as a DuckDB view."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._connection = duckdb.connect()
        for table_path in folder.glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            self._connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )

    def arrow(self, statement: str) -> pa.Table:
        return self._connection.sql(statement).to_arrow_table()

    def pandas(self, statement: str) -> pd.DataFrame:
        return self.arrow(statement).to_pandas()


def make_df(schema: str, *rows: Any) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return create_local_dataframe(SparkSession.active(), tuples, schema)


def make_vector_df(
    matrix: np.ndarray, labels: Sequence | None = None, prefix: str = "k"
) -> DataFrame:
    """Create a DataFrame of keys, labels and feature vectors. Keys sort in input row order."""
    labels = (
        [None] * len(matrix) if labels is None else [int(label) for label in labels]
    )
    keys = [f"{prefix}{i:06d}" for i in range(len(matrix))]
    schema = f"{MATCH_KEY} string, label int, features array<double>"
    return make_df(schema, *zip(keys, labels, np.asarray(matrix, float).tolist()))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def collect_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by match key."""
    return [value for _, value in collect_sorted_rows(df, MATCH_KEY, column)]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names, actual.column_names
    actual_rows, expected_rows = (
        _sort_rows(zip(*(column.to_pylist() for column in table)))
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for name, a, b in zip(expected.column_names, actual_row, expected_row):
            assert _values_equal(
                a, b
            ), f"{name} is {a!r} instead of {b!r} in the row {expected_row[:4]}"


def stop(*_: Any) -> NoReturn:
    """Raise an error to simulate a failure at any step of a job."""
    raise RuntimeError("stopped")


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame that raises an error when evaluated past its first row."""
    is_first = monotonically_increasing_id() == 0
    return df.coalesce(1).where(when(is_first, True).otherwise(raise_error("stopped")))


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def _values_equal(a: Any, b: Any) -> bool:
    if type(a) is not type(b):
        return False
    if isinstance(a, list):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: Any) -> tuple:
        if isinstance(value, list):
            return (2, [sort_key(element) for element in value])
        return (0,) if value is None else (2, value) if value == value else (1,)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
