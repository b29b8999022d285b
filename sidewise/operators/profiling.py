"""Column profiling for wide tables, without a separate scan per column."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DoubleType, NumericType

from sidewise.functions import sql
from sidewise.functions.arrays import lookup_by_index
from sidewise.functions.numbers import entropy, round_double
from sidewise.operators.catalog import FeatureTable
from sidewise.operators.cells import (
    unpivot_expressions,
    attach_position_names,
    numeric_columns,
    unpivot_vector,
)
from sidewise.operators.splits import union_splits, union_all
from sidewise.schema import SPLITS, TEST, TRAIN

# Sketches of 2**14 registers have a standard error of 0.8%.
SKETCH_PRECISION = 14

# Spark falls back to sort-based aggregation at 128 sketches per task, so each scan stays below that.
_SKETCHES_PER_SCAN = 125


def summarize_table(table: DataFrame, order_by: str, num_samples: int = 3) -> DataFrame:
    """Return one row per column: type, missing and distinct counts, sample values and entropy.

    Null and NaN count as missing. Samples are taken from the first rows by ``order_by`` and
    formatted as strings.
    """
    non_missing_count = when(~col("is_missing"), col("n"))
    profile_df = (
        _compute_value_counts(table, table.columns, {"n": count("*")})
        .groupBy("position")
        .agg(
            F.sum("n").alias("row_count"),
            F.sum(when(col("is_missing"), col("n"))).alias("missing"),
            count(non_missing_count).alias("uniques"),
            entropy(non_missing_count).alias("entropy"),
        )
    )
    types = [data_type for _, data_type in table.dtypes]
    return (
        attach_position_names(profile_df, table.columns)
        .fillna(0)
        .select(
            "column_name",
            lookup_by_index(types, "string", "position").alias("data_type"),
            "row_count",
            lit(len(types)).alias("column_count"),
            "missing",
            "uniques",
            *(
                lookup_by_index(sample_row, "string", "position").alias(f"sample_{i}")
                for i, sample_row in enumerate(
                    _first_rows_as_text(table, order_by, num_samples), 1
                )
            ),
            "entropy",
        )
    )


def compare_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Profile each numeric column in both splits and count values found only in the test set."""
    columns = numeric_columns(train_df)
    count_exprs = {split: count_if(col("split") == split) for split in SPLITS}
    counts_df = _compute_value_counts(
        union_splits(train_df, test_df), columns, count_exprs, keep=["split"]
    )

    is_present = ~col("is_missing")
    is_unseen = is_present & (col(TRAIN) == 0)

    def count_rows(split: str, condition: Column) -> Column:
        return F.sum(when(condition, col(split)).otherwise(0))

    def compute_missing_rate(split: str) -> Column:
        return try_divide(count_rows(split, ~is_present), F.sum(split)).alias(
            f"{split}_missing_share"
        )

    def compute_mean(split: str) -> Column:
        total = F.sum(col("number") * col(split))
        return try_divide(total, count_rows(split, is_present)).alias(f"{split}_mean")

    def count_distinct(split: str) -> Column:
        return count_if(is_present & (col(split) > 0)).alias(f"{split}_uniques")

    profile_df = counts_df.groupBy("position").agg(
        *(
            metric(split)
            for metric in (compute_missing_rate, compute_mean, count_distinct)
            for split in SPLITS
        ),
        count_if(is_unseen).alias("unseen_values"),
        count_rows(TEST, is_unseen).alias("unseen_rows"),
    )
    count_cols = ["train_uniques", "test_uniques", "unseen_values", "unseen_rows"]
    return (
        attach_position_names(profile_df, columns)
        .drop("position")
        .fillna(0, count_cols)
    )


def approximate_profile(
    table: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Compute exact missing counts and HyperLogLog distinct counts, shuffling only sketches."""
    value_exprs = [sql.normalize_missing(field) for field in table.schema]
    hash_exprs = [f"if({expr} IS NULL, NULL, xxhash64({expr}))" for expr in value_exprs]
    non_missing_count = count("value")
    distinct_estimate = hll_sketch_estimate(hll_sketch_agg("value", precision))
    profile_df = union_all(
        unpivot_expressions(table, hash_exprs[start : start + _SKETCHES_PER_SCAN])
        .groupBy((col("position") + start).alias("position"))
        .agg(
            count("*").alias("row_count"),
            (count("*") - non_missing_count).alias("missing"),
            least(distinct_estimate, non_missing_count).alias("approx_uniques"),
        )
        for start in range(0, len(hash_exprs), _SKETCHES_PER_SCAN)
    )
    return attach_position_names(profile_df, table.columns).drop("position").fillna(0)


def profile_features(table: FeatureTable, decimals: int = 9) -> DataFrame:
    """Return one row of statistics per feature, to identify empty, constant and sparse features.

    Values are rounded to ``decimals`` places so floating-point error doesn't inflate distinct counts.
    """
    counts_df = (
        unpivot_vector(table.rows)
        .groupBy("position", round_double(col("value"), decimals).alias("value"))
        .agg(count("*").alias("n"))
    )
    value, n = col("value"), col("n")
    profile_df = counts_df.groupBy("position").agg(
        F.sum(when(value.isNull(), n)).alias("missing"),
        F.sum(when(value == 0, n)).alias("zeros"),
        count(value).alias("uniques"),
        entropy(when(value.isNotNull(), n)).alias("entropy"),
    )
    named_profile_df = (
        attach_position_names(profile_df, table.names, "feature")
        .drop("position")
        .fillna(0)
    )
    return named_profile_df.withColumn("is_constant", col("uniques") <= 1)


def _compute_value_counts(
    table: DataFrame,
    columns: Sequence[str],
    count_exprs: Mapping[str, Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``position``, ``is_missing``, ``number`` and counts per column and distinct value.

    Columns are scanned in groups by data type, so values are compared exactly, without a string cast.
    """
    fields = {field.name: field for field in table.schema}
    positions_by_type: dict[DataType, list[int]] = defaultdict(list)
    for position, name in enumerate(columns):
        positions_by_type[fields[name].dataType].append(position)

    def count_values_for_type(data_type: DataType, positions: list[int]) -> DataFrame:
        value_exprs = [
            sql.normalize_missing(fields[columns[position]]) for position in positions
        ]
        numeric_value = (
            col("value") if isinstance(data_type, NumericType) else lit(None)
        )
        return (
            unpivot_expressions(table, value_exprs, keep)
            .groupBy("position", "value")
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
            .select(
                lookup_by_index(positions, "int", "position").alias("position"),
                col("value").isNull().alias("is_missing"),
                numeric_value.cast("double").alias("number"),
                *count_exprs,
            )
        )

    return union_all(
        count_values_for_type(*group) for group in positions_by_type.items()
    )


def _first_rows_as_text(
    table: DataFrame, order_by: str, num_rows: int
) -> list[list[str | None]]:
    """Return the first ``num_rows`` rows as strings, padded with null rows if there are too few.

    The cutoff is found using only the sort column, so that the full-width scan can skip
    most files based on their statistics.
    """
    sort_col = col(sql.quote_identifier(order_by))
    cutoff = (
        table.select(sort_col)
        .orderBy(sort_col)
        .limit(num_rows)
        .agg(F.max(sort_col))
        .scalar()
    )
    table = table.filter(sort_col.isNull() | (sort_col <= cutoff))
    value_exprs = [
        (
            sql.normalize_missing(field)
            if field.dataType == DoubleType()
            else f"string({sql.normalize_missing(field)})"
        )
        for field in table.schema
    ]
    rows = table.orderBy(sort_col).limit(num_rows).selectExpr(*value_exprs).collect()
    formatted_rows = [[_format_as_string(value) for value in row] for row in rows]
    return formatted_rows + [[None] * len(value_exprs)] * (
        num_rows - len(formatted_rows)
    )


def _format_as_string(value: Any) -> str | None:
    """Format doubles in their shortest form, avoiding the scientific notation a cast would use."""
    return (
        np.format_float_positional(value, trim="0")
        if isinstance(value, float)
        else value
    )
