"""Tests for the nearest-neighbor join against a brute-force search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sidewise.operators import clusters, neighbors
from sidewise.operators.neighbors import (
    APPROXIMATE,
    EXACT,
    nearest_neighbors,
    neighbor_vote,
)
from sidewise.queries import models_sql
from sidewise.schema import MATCH_KEY
from tests import brute_force
from tests.support import collect_sorted_rows, make_vector_df

SMALL_BLOCK_SETTINGS = EXACT._replace(block_rows=2)
RNG = np.random.default_rng(5)
POINT_CLOUDS = {
    "clusters": RNG.normal(size=(1500, 3)) + 20 * RNG.integers(0, 4, (1500, 1)),
    "ties on a grid": RNG.integers(0, 6, (1500, 3)) * 0.1,
    "all but equal": 1 + RNG.normal(size=(1500, 3)) * 1e-12,
    "a third are copies": RNG.standard_cauchy((1500, 8))
    * (RNG.random((1500, 1)) > 1 / 3),
}


def _brute_force_neighbors(queries, candidates, k):
    squared_distances = np.round(brute_force.squared_distances(queries, candidates), 9)
    return [
        (f"q{query_idx:06d}", rank, f"k{candidate_idx:06d}")
        for query_idx, nearest_indices in enumerate(
            np.argsort(squared_distances, kind="stable")[:, :k]
        )
        for rank, candidate_idx in enumerate(nearest_indices, 1)
    ]


def _search_neighbors(queries, candidates, k, **settings):
    neighbors_df = nearest_neighbors(
        make_vector_df(queries, prefix="q"), make_vector_df(candidates), k, **settings
    )
    return collect_sorted_rows(neighbors_df, MATCH_KEY, "neighbor_rank", "neighbor_id")


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_search_is_exact_across_many_blocks_cells_and_tiles(monkeypatch, cloud):
    monkeypatch.setattr(clusters, "_MAX_TILE_VISITS", 150)
    queries = POINT_CLOUDS[cloud][:200]
    candidates = POINT_CLOUDS[cloud][200:]
    actual = _search_neighbors(
        queries, candidates, 25, effort=EXACT._replace(block_rows=120, cell_rows=10)
    )
    assert actual == _brute_force_neighbors(queries, candidates, 25)


def test_search_is_exact_when_queries_are_batched(monkeypatch):
    monkeypatch.setattr(neighbors, "_MAX_HELD_PAIRS", 700)
    queries = POINT_CLOUDS["ties on a grid"][:200]
    candidates = POINT_CLOUDS["ties on a grid"][200:]
    assert _search_neighbors(queries, candidates, 25) == _brute_force_neighbors(
        queries, candidates, 25
    )


def test_peak_search_memory_does_not_grow_with_query_count():
    def make_points(count, **columns):
        features = list(np.random.default_rng(count).normal(size=(count, 3)))
        columns = {name: [value] * count for name, value in columns.items()}
        return pa.table(
            {"id": list(map(str, range(count))), "features": features, **columns}
        )

    def profile_search(num_queries):
        queries = make_points(num_queries, bound=np.inf, budget=np.inf)
        candidates = make_points(120, cell=0)
        tracemalloc.start()
        try:
            num_pairs = sum(
                map(len, neighbors._search_tile(100, [], None, queries, candidates))
            )
            return num_pairs, tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    (_, small_input_peak), (num_pairs, large_input_peak) = profile_search(
        4000
    ), profile_search(12_000)
    assert large_input_peak < 1.2 * small_input_peak
    assert num_pairs == 100 * 12_000


def test_approximate_search_has_high_recall_across_many_clusters():
    points = RNG.normal(size=(20_100, 21))
    queries, candidates = points[:100], points[100:]
    actual = _search_neighbors(queries, candidates, 20, effort=APPROXIMATE)
    expected = {
        (query, neighbor)
        for query, _, neighbor in _brute_force_neighbors(queries, candidates, 20)
    }
    assert len(actual) == len(expected)
    assert sum(
        (query, neighbor) in expected for query, _, neighbor in actual
    ) >= 0.9 * len(expected)


def test_approximate_search_cost_scales_with_sqrt_of_table_size(spark, tables_named):
    vectors_df = (
        tables_named("sf0.1")
        .pandas(models_sql.DIFFERENCE_VECTORS)
        .sort_values(MATCH_KEY)
    )
    points = np.stack(vectors_df.features)
    points = brute_force.standardize(points, points)
    # Swap the sides of each match to double the candidate set with equally realistic data.
    queries = points[:200]
    candidates = np.vstack([points[200:], -points[200:]])
    scan_fractions = []
    for size in (4000, 8000, 16_000):
        comparisons = spark.sparkContext.accumulator(0)
        settings = APPROXIMATE._replace(block_rows=2000)
        actual = _search_neighbors(
            queries, candidates[:size], 100, effort=settings, work=comparisons
        )
        expected = {
            (query, neighbor)
            for query, _, neighbor in _brute_force_neighbors(
                queries, candidates[:size], 100
            )
        }
        assert sum(
            (query, neighbor) in expected for query, _, neighbor in actual
        ) >= 0.85 * len(expected)
        scan_fractions.append(comparisons.value / len(queries) / size)
    assert scan_fractions[0] < 0.5
    assert scan_fractions[2] < 0.8 * scan_fractions[1] < 0.64 * scan_fractions[0]


def test_returns_all_candidates_when_fewer_than_k():
    queries = POINT_CLOUDS["clusters"][:2]
    candidates = POINT_CLOUDS["clusters"][2:9]
    actual = _search_neighbors(queries, candidates, 100, effort=SMALL_BLOCK_SETTINGS)
    assert actual == _brute_force_neighbors(queries, candidates, 100)
    assert (
        _search_neighbors(queries[:0], candidates, 100, effort=SMALL_BLOCK_SETTINGS)
        == []
    )


def test_vote_returns_win_rate_or_null_without_neighbors():
    queries_df = make_vector_df([[0.0]], prefix="q")
    labelled_df = make_vector_df([[1.0], [-1.0], [2.0], [2.0], [9.0]], [1, 1, 0, 1, 1])
    assert collect_sorted_rows(neighbor_vote(queries_df, labelled_df, 3)) == [
        ("q000000", 3, 2 / 3)
    ]
    assert collect_sorted_rows(neighbor_vote(queries_df, labelled_df.limit(0), 3)) == [
        ("q000000", 0, None)
    ]
