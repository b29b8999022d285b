"""Tests for imputation, scaling and persistence of fitted stages."""

import numpy as np
from pytest import approx
from sidewise.ml.preparation import MeanImputer, Standardizer
from sidewise.operators.cells import compute_means_and_scales
from sidewise.schema import MATCH_KEY
from tests.support import (
    NAN,
    collect_column,
    make_df,
    collect_sorted_rows,
    make_vector_df,
)

VECTORS_SCHEMA = f"{MATCH_KEY} string, features array<double>"


def test_imputer_keeps_fractional_means_and_drops_all_missing_columns():
    schema = "id string, `n.1` int, empty double"
    train_df = make_df(schema, ("a", 1, None), ("b", 2, NAN), ("c", None, None))
    imputer = MeanImputer().fit(train_df)
    assert imputer.transform(train_df).columns == ["id", "n.1"]
    assert collect_sorted_rows(
        imputer.transform(make_df(schema, ("t", None, 9.0), ("u", 70, None)))
    ) == [
        ("t", 1.5),
        ("u", 70.0),
    ]


def test_scaling_uses_population_stddev_after_imputation():
    train_df = make_df(
        VECTORS_SCHEMA,
        ("a", [1.0, None, 0.1]),
        ("b", [2.0, NAN, 0.1]),
        ("c", [NAN, None, 0.1]),
    )
    scaler = Standardizer().fit(train_df)
    assert collect_column(scaler.transform(train_df), "features") == [
        [approx(-1.224745), 0.0],
        [approx(1.224745), 0.0],
        [0.0, 0.0],
    ]
    test_df = make_df(VECTORS_SCHEMA, ("t", [3.0, 5.0, 2.1]))
    assert collect_column(scaler.transform(test_df), "features") == [
        approx([3.674235, 2.0])
    ]


def test_sparse_statistics_match_dense_statistics():
    rng = np.random.default_rng(0)
    matrix = rng.poisson(0.2, (200, 6)) * rng.choice([1, -3.5, NAN], (200, 6))
    matrix[:, [1, 5]] = 0
    matrix[:, 2] = rng.choice([0, NAN], 200)
    matrix[:, 3] = rng.choice([0, 1], 200)
    means, scales = zip(
        *compute_means_and_scales(make_vector_df(matrix).repartition(3))
    )
    expected_means = np.nanmean(matrix, axis=0)
    expected_stddevs = np.where(np.isnan(matrix), expected_means, matrix).std(axis=0)
    assert means == approx(expected_means)
    assert scales == approx(np.where(expected_stddevs > 0, expected_stddevs, 1))
    assert compute_means_and_scales(make_df(VECTORS_SCHEMA)) == []


def test_exempt_features_are_imputed_but_not_scaled():
    train_df = make_df(VECTORS_SCHEMA, ("a", [1.0, 1.0]), ("b", [3.0, 3.0]))
    scaled_df = (
        Standardizer(exempt=[1])
        .fit(train_df)
        .transform(make_df(VECTORS_SCHEMA, ("t", [None, None])))
    )
    assert collect_column(scaled_df, "features") == [[0.0, 2.0]]
