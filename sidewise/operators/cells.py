"""Unpivot wide tables and vectors to one row per cell, with its ``position`` and ``value``.

Grouping by position computes statistics for any number of columns with one small query plan, and
partial aggregation means each task shuffles one row per column. One aggregate expression
per column would take longer to compile than to run.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    broadcast,
    col,
    count,
    posexplode_outer,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import NumericType

from sidewise.functions import sql
from sidewise.functions.numbers import nan_to_null
from sidewise.sources.tables import create_local_dataframe


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_vector(
    df: DataFrame, vector_column: str = "features", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode an array column into ``position`` and ``value`` rows."""
    # A plain posexplode adds a filter for empty arrays, which evaluates the vector a second time.
    long_df = df.select(
        *keep, posexplode_outer(vector_column).alias("position", "value")
    )
    return long_df.filter(col("position").isNotNull())


def unpivot_expressions(
    df: DataFrame, expressions: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Evaluate SQL expressions of the same type and unpivot the results."""
    array_expr = (
        sql.array(expressions) if expressions else "cast(array() AS array<double>)"
    )
    return unpivot_vector(df.selectExpr(*keep, f"{array_expr} AS cells"), "cells", keep)


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, converting NaN to null."""
    fields = {field.name: field for field in df.schema}
    value_exprs = [f"double({sql.normalize_missing(fields[name])})" for name in columns]
    return unpivot_expressions(df, value_exprs, keep)


def compute_moments(
    long_df: DataFrame, group_by: Sequence[str] = ("position",)
) -> DataFrame:
    """Summarize ``value`` per group: ``n``, ``missing``, ``low``, ``high`` and the moments below.

    ``mean`` and ``deviation`` (population stddev) ignore nulls and are exact for a constant group.
    ``scale`` is the divisor used for standardization: the standard deviation after mean
    imputation, or 1 if that is 0. All three are null for an all-null group.
    """
    n = count("value")
    min_value = F.min("value")
    max_value = F.max("value")
    stddev = when(min_value == max_value, 0.0).otherwise(stddev_pop("value"))
    imputed_stddev = stddev * sqrt(try_divide(n, count("*")))
    return long_df.groupBy(*group_by).agg(
        n.alias("n"),
        (count("*") - n).alias("missing"),
        min_value.alias("low"),
        max_value.alias("high"),
        when(min_value == max_value, min_value).otherwise(avg("value")).alias("mean"),
        stddev.alias("deviation"),
        when(imputed_stddev == 0, 1.0).otherwise(imputed_stddev).alias("scale"),
    )


def compute_means_and_scales(df: DataFrame) -> list[tuple[float | None, float | None]]:
    """Return ``mean`` and ``scale`` (see ``compute_moments``) for each element of ``features``.

    Vectors must have equal length. Most elements are zero counts, so zeros are not aggregated and
    their number is derived from the row count. Only the last position is aggregated in full, which
    provides the row count and the vector length.
    """
    value = nan_to_null("value")
    vectors_df = df.select("features", (array_size("features") - 1).alias("last"))
    stats_df = (
        unpivot_vector(vectors_df, keep=["last"])
        .filter(~col("value").eqNullSafe(0.0) | (col("position") == col("last")))
        .groupBy("position")
        .agg(
            count("*"),
            *(agg_fn(value) for agg_fn in (count, F.sum, var_pop, F.min, F.max)),
        )
    )
    stats_by_position = {position: stats for position, *stats in stats_df.collect()}
    if not stats_by_position:
        return []
    last_position = max(stats_by_position)
    row_count = stats_by_position[last_position][0]

    def compute_mean_and_scale(
        cell_count: int,
        n: int,
        total: float,
        variance: float,
        min_value: float,
        max_value: float,
    ) -> tuple[float | None, float | None]:
        skipped_zeros = row_count - cell_count
        if not n:
            return (0.0, 1.0) if skipped_zeros else (None, None)
        if min_value == max_value and not skipped_zeros:
            return min_value, 1.0
        mean = total / (n + skipped_zeros)
        sum_of_squares = (
            n * (variance + (total / n - mean) ** 2) + skipped_zeros * mean**2
        )
        return mean, math.sqrt(sum_of_squares / row_count) or 1.0

    if any(cell_count > row_count for cell_count, *_ in stats_by_position.values()):
        raise ValueError(
            f"Every vector in 'features' must have {last_position + 1} entries"
        )
    return [
        (
            compute_mean_and_scale(*stats_by_position[i])
            if i in stats_by_position
            else (0.0, 1.0)
        )
        for i in range(last_position + 1)
    ]


def attach_position_names(
    report: DataFrame, names: Sequence[str], name_column: str = "column_name"
) -> DataFrame:
    """Join names to a report with at most one row per position. Missing positions get nulls."""
    names_df = create_local_dataframe(
        report.sparkSession, enumerate(names), f"position int, {name_column} string"
    )
    return names_df.join(broadcast(report), "position", "left")
