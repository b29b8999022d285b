"""Outlier detection using the three-sigma rule.

The limits are the mean plus or minus a number of population standard deviations. A value on a
limit is neither an outlier nor an inlier, so a constant group has no outliers and no inliers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, count_if, expr, first, try_divide

from sidewise.functions import sql
from sidewise.functions.arrays import lookup_by_index
from sidewise.operators.cells import (
    compute_moments,
    attach_position_names,
    unpivot_numeric_columns,
    numeric_columns,
)
from sidewise.operators.joins import join_lookup
from sidewise.session import materialize
from sidewise.sources.tables import create_local_dataframe

SIGMAS = 3.0

# Values within this many standard deviations of a limit count as on it, to absorb rounding error.
_LIMIT_TOLERANCE = 1e-9

# Sums of squares lose precision when centred this many standard deviations from the mean.
_MAX_ORIGIN_DRIFT = 100.0


def outlier_counts(
    long_df: DataFrame, group_cols: Sequence[str], sigmas: float = SIGMAS
) -> DataFrame:
    """Return the limits and the outlier and inlier counts per group with a non-null ``value``."""
    values_df = long_df.select(*group_cols, "value").filter(col("value").isNotNull())
    stats_df = compute_moments(values_df, group_cols).select(
        *group_cols, "mean", "deviation"
    )
    mean, stddev = col("mean"), col("deviation")
    offset = col("value") - mean
    return (
        join_lookup(values_df, stats_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            first(mean - sigmas * stddev).alias("lower_limit"),
            first(mean + sigmas * stddev).alias("upper_limit"),
            count_if(-offset > (sigmas + _LIMIT_TOLERANCE) * stddev).alias("low_count"),
            count_if(offset > (sigmas + _LIMIT_TOLERANCE) * stddev).alias("high_count"),
            count_if(F.abs(offset) < (sigmas - _LIMIT_TOLERANCE) * stddev).alias(
                "inlier_count"
            ),
        )
    )


def outlier_report(df: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Report each numeric column's outliers as a count and as a percentage of its inliers."""
    columns = numeric_columns(df)
    counts_df = outlier_counts(
        unpivot_numeric_columns(df, columns), ["position"], sigmas
    )
    num_outliers = col("low_count") + col("high_count")
    return (
        attach_position_names(counts_df, columns)
        .fillna(0, ["low_count", "high_count", "inlier_count"])
        .select(
            "column_name",
            "lower_limit",
            "upper_limit",
            "low_count",
            "high_count",
            num_outliers.alias("outlier_count"),
            "inlier_count",
            bround(try_divide(100.0 * num_outliers, "inlier_count"), 4).alias(
                "outlier_percent"
            ),
        )
    )


def keep_inliers(df: DataFrame, column: str, sigmas: float = SIGMAS) -> DataFrame:
    """Return the rows whose value in ``column`` lies strictly between the outlier limits.

    The limits are inlined as literals to allow predicate pushdown.
    """
    mean, stddev = (
        compute_moments(unpivot_numeric_columns(df, [column]), ())
        .select("mean", "deviation")
        .first()
    )
    if mean is None:
        return df.limit(0)
    threshold = (sigmas - _LIMIT_TOLERANCE) * stddev
    value = col(sql.quote_identifier(column))
    return df.filter((value > mean - threshold) & (value < mean + threshold))


def trim_until_stable(
    long_df: DataFrame, names: Sequence[str], sigmas: float = SIGMAS
) -> DataFrame:
    """Apply iterative sigma clipping to each position until no more values are removed.

    Returns one row per ``name`` with the number of ``rounds`` that removed values and statistics
    for the remaining values. The input is scanned once to build value counts. Each later pass
    is a single aggregation over those counts, covering all positions that have not converged.
    """
    counts_df = materialize(
        long_df.dropna(subset="value").groupBy("position", "value").count()
    )
    states = [_TrimState() for _ in names]
    while summaries := _summarize_remaining(counts_df, states):
        for summary in summaries:
            states[summary.position].advance(summary, sigmas)

    value_type = long_df.schema["value"].dataType.simpleString()
    return create_local_dataframe(
        long_df.sparkSession,
        [
            (
                name,
                s.rounds,
                s.total - s.kept,
                s.kept,
                s.low,
                s.high,
                s.mean,
                s.deviation,
            )
            for name, s in zip(names, states)
        ],
        f"name string, rounds int, removed bigint, kept bigint, min_value {value_type}, "
        f"max_value {value_type}, mean double, deviation double",
    )


@dataclass
class _TrimState:
    """Sigma-clipping state for one position. Values strictly between the bounds are retained."""

    above: float = -math.inf
    below: float = math.inf
    origin: float = 0.0
    settled: bool = False
    rounds: int = 0
    total: int = 0
    kept: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    deviation: float | None = None

    def advance(self, summary: Row, sigmas: float) -> None:
        """Tighten the bounds or mark convergence, given a summary of the remaining values."""
        self.total = max(self.total, summary.n)
        if float(summary.low) == float(summary.high):
            self._settle(summary, float(summary.low), 0.0)
            return
        mean = self.origin + summary.drift
        stddev = math.sqrt(max(summary.square - summary.drift**2, 0.0))
        is_imprecise = (
            mean != self.origin and abs(summary.drift) > _MAX_ORIGIN_DRIFT * stddev
        )
        self.origin = mean
        if is_imprecise:
            return

        threshold = (sigmas - _LIMIT_TOLERANCE) * stddev
        if (
            mean - threshold < float(summary.low)
            and float(summary.high) < mean + threshold
        ):
            self._settle(summary, mean, stddev)
        else:
            self.above = max(self.above, mean - threshold)
            self.below = min(self.below, mean + threshold)
            self.rounds += 1

    def _settle(self, summary: Row, mean: float, stddev: float) -> None:
        self.kept, self.low, self.high = summary.n, summary.low, summary.high
        self.mean, self.deviation = mean, stddev
        self.settled = True


def _summarize_remaining(
    counts_df: DataFrame, states: Sequence[_TrimState]
) -> list[Row]:
    """Return the range and moments about ``origin`` for each non-empty, unconverged position."""
    if all(state.settled for state in states):
        return []
    bounds = [
        None if s.settled else {"above": s.above, "below": s.below, "origin": s.origin}
        for s in states
    ]
    bounds_type = "struct<above: double, below: double, origin: double>"
    return (
        counts_df.withColumn("trim", lookup_by_index(bounds, bounds_type, "position"))
        .filter("value > trim.above AND value < trim.below")
        .groupBy("position")
        .agg(
            F.sum("count").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            expr("sum(count * (value - trim.origin)) / sum(count) AS drift"),
            expr("sum(count * pow(value - trim.origin, 2)) / sum(count) AS square"),
        )
        .collect()
    )
