"""Tests for tree aggregation across partitions at different merge depths."""

import numpy as np
import pytest

from sidewise.operators import matrices
from sidewise.operators.matrices import (
    merge_over_batches,
    tree_sum_by_key,
    sum_over_batches,
)


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_partial_sums_are_fully_merged_before_finalizing(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(matrices, "_MERGE_FAN_IN", 3)
    df = spark.range(100, numPartitions=partitions)

    def compute_power_sums(batch):
        return [
            np.sum(batch["id"].to_numpy() ** power, keepdims=True) for power in range(5)
        ]

    expected = [sum(n**power for n in range(100)) for power in range(5)]
    assert (
        np.concatenate(sum_over_batches(df, compute_power_sums, partitions)).tolist()
        == expected
    )
    totals = merge_over_batches(
        df,
        lambda batch: enumerate(compute_power_sums(batch)),
        partitions,
        finish=lambda _, total: [*total],
    )
    assert list(totals.items()) == [
        (power, [total]) for power, total in enumerate(expected)
    ]


@pytest.mark.parametrize(("numbers", "partitions"), [(1, 3), (5, 1), (2, 7)])
def test_sums_arrays_by_key_at_any_tree_depth(spark, monkeypatch, numbers, partitions):
    monkeypatch.setattr(matrices, "_MERGE_FAN_IN", 3)
    keyed_arrays = [(n % numbers, np.array([n])) for n in range(100)]
    totals = tree_sum_by_key(
        spark.sparkContext.parallelize(keyed_arrays, partitions), numbers, partitions
    )
    assert totals == {key: sum(range(key, 100, numbers)) for key in range(numbers)}
