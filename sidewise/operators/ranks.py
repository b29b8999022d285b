"""Distributed ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from sidewise.session import materialize


def compute_average_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return each group's distinct values with a 1-based ``rank``; ties get their average rank.

    To avoid sorting a whole group in one task, rows are aggregated to value counts and then
    range-partitioned. Ranks in each partition are offset by the counts in preceding partitions.
    """

    def sum_preceding_counts(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("count")

    counts_df = (
        df.groupBy(*group_cols, value_col)
        .count()
        .repartitionByRange(*group_cols, value_col)
    )
    counts_df = materialize(counts_df.withColumn("range", spark_partition_id()))
    partition_sizes_df = counts_df.groupBy(*group_cols, "range").agg(
        F.sum("count").alias("count")
    )
    offsets_df = partition_sizes_df.select(
        *group_cols, "range", sum_preceding_counts("range", *group_cols).alias("start")
    )
    rank = (
        col("start")
        + sum_preceding_counts(value_col, *group_cols, "range")
        + (col("count") + 1) / 2
    )
    return counts_df.join(offsets_df, [*group_cols, "range"]).select(
        *group_cols, value_col, rank.alias("rank")
    )
