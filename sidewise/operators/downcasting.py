"""Downcast numeric columns to the smallest types that fit their values."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sidewise.functions import sql
from sidewise.operators.cells import compute_moments, unpivot_numeric_columns
from sidewise.sources.tables import create_local_dataframe

_INTEGER_TYPES = {
    "tinyint": np.iinfo(np.int8),
    "smallint": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
    "bigint": np.iinfo(np.int64),
}
_FRACTIONAL_TYPES = {"float": np.finfo(np.float32), "double": np.finfo(np.float64)}
_BYTES_BY_TYPE = {
    name: info.bits // 8 for name, info in (_INTEGER_TYPES | _FRACTIONAL_TYPES).items()
}

_REPORT_SCHEMA = (
    "column_name string, old_type string, new_type string, min_value double, max_value double, "
    "old_bytes bigint, new_bytes bigint, table_saved_percent double"
)


class DowncastResult(NamedTuple):
    """The downcast ``table`` and a ``report`` with one row per numeric column."""

    table: DataFrame
    report: DataFrame


def narrowest_type(
    data_type: str, min_value: float | None, max_value: float | None
) -> str:
    """Return the narrowest type in the same numeric family that strictly contains the range."""
    if min_value is None or max_value is None:
        return data_type
    type_limits = _INTEGER_TYPES if data_type in _INTEGER_TYPES else _FRACTIONAL_TYPES
    candidates = (
        name
        for name, info in type_limits.items()
        if float(info.min) < min_value and max_value < float(info.max)
    )
    return min(next(candidates, data_type), data_type, key=_BYTES_BY_TYPE.get)


def downcast(df: DataFrame, include_floats: bool = True) -> DowncastResult:
    """Cast each numeric column to its narrowest type, using one scan to find the value ranges.

    Doubles are downcast by range alone and lose precision; ``include_floats=False`` skips them.
    Reported sizes are uncompressed: row count times type width.
    """
    old_types = {
        name: data_type for name, data_type in df.dtypes if data_type in _BYTES_BY_TYPE
    }
    columns = list(old_types)
    moments_df = compute_moments(unpivot_numeric_columns(df, columns))
    column_stats = moments_df.selectExpr(
        "position", "low", "high", "n + missing AS rows"
    ).collect()
    row_count = column_stats[0].rows if column_stats else 0
    ranges = dict.fromkeys(columns, (None, None))
    ranges |= {columns[row.position]: (row.low, row.high) for row in column_stats}

    new_types = {
        name: (
            narrowest_type(old, *ranges[name])
            if include_floats or old in _INTEGER_TYPES
            else old
        )
        for name, old in old_types.items()
    }
    old_bytes = {name: row_count * _BYTES_BY_TYPE[old_types[name]] for name in columns}
    new_bytes = {name: row_count * _BYTES_BY_TYPE[new_types[name]] for name in columns}
    saved_percent = (
        100 * (1 - sum(new_bytes.values()) / sum(old_bytes.values()))
        if row_count
        else None
    )
    report_rows = [
        (
            c,
            old_types[c],
            new_types[c],
            *ranges[c],
            old_bytes[c],
            new_bytes[c],
            saved_percent,
        )
        for c in columns
    ]

    def build_cast_expr(name: str) -> str:
        column = sql.quote_identifier(name)
        return (
            f"cast({column} AS {new_types[name]}) AS {column}"
            if name in new_types
            else column
        )

    return DowncastResult(
        df.selectExpr(*map(build_cast_expr, df.columns)),
        create_local_dataframe(df.sparkSession, report_rows, _REPORT_SCHEMA),
    )
