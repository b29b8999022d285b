"""Parquet I/O and validated transfer of small tables between the driver and Spark."""

import posixpath
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECTED_ROWS = 100_000

_COLUMN_STATISTICS_KEY = "parquet.column.statistics.enabled"
_WIDE_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def write_wide_table(
    df: DataFrame, path: str, filtered_by: Sequence[str] | None = None
) -> None:
    """Write a DataFrame with hundreds of values per row as a new Parquet table.

    Dictionary encoding dominates the cost of such a write, so this uses plain encoding and relies
    on a stronger codec to compress repeated values. If ``filtered_by`` is given, min/max
    statistics are written only for those filter columns.
    """
    options = dict(_WIDE_PARQUET_OPTIONS)
    if filtered_by is not None:
        options |= {_COLUMN_STATISTICS_KEY: "false"} | {
            f"{_COLUMN_STATISTICS_KEY}#{name}": "true" for name in filtered_by
        }
    df.write.options(**options).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid a Python task on every read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect all rows in sorted order, raising ``ValueError`` if there are more than ``limit``."""
    rows = df.orderBy(*df.columns).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}")
    return rows
