"""Tests for holdout splits and ROC AUC."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from sidewise.operators import holdouts
from sidewise.operators.holdouts import holdout_rows, with_holdouts
from sidewise.schema import MATCH_KEY
from tests import brute_force
from tests.support import make_df, collect_sorted_rows

SCORES_SCHEMA = "model string, score double, label int"


def _expected_holdouts(keys, num_splits, seed=0):
    return sorted(
        (split, key)
        for split in range(num_splits)
        for key, is_holdout in zip(keys, brute_force.holdout_mask(keys, split, seed))
        if is_holdout
    )


@pytest.mark.parametrize("size", [0, 1, 25, 30])
def test_holdout_size_is_ten_percent_rounded_up(size):
    keys = [f"ключ {number}" for number in range(size)]
    holdouts_df = with_holdouts(make_df(f"{MATCH_KEY} string", *keys).repartition(3))
    assert collect_sorted_rows(holdout_rows(holdouts_df)) == _expected_holdouts(
        keys, 10
    )


def test_oversized_bucket_is_subdivided_before_sorting(monkeypatch):
    monkeypatch.setattr(holdouts, "_MAX_SORTED_ROWS", 1)
    keys = [str(number) for number in range(5000)]
    holdouts_df = with_holdouts(make_df(f"{MATCH_KEY} string", *keys), splits=3, seed=5)
    assert collect_sorted_rows(holdout_rows(holdouts_df)) == _expected_holdouts(
        keys, 3, seed=5
    )


def test_holdout_fraction_and_key_are_configurable(spark):
    holdouts_df = with_holdouts(
        spark.range(100), splits=1, share=Fraction(1, 3), key="id"
    )
    assert holdout_rows(holdouts_df).count() == 34
