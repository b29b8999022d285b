"""Tests for the prefix-tree Jaccard join and connected components against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sidewise.llm.components import connected_components
from sidewise.llm.jaccard import JaccardJoin
from sidewise.llm.queries import near_copy_groups
from sidewise.llm.queries_sql import NEAR_COPY_GROUPS
from sidewise.llm.trie import PrefixTree
from tests.llm.support import documents, random_text, values
from tests.support import assert_same_table, make_df, collect_sorted_rows


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def compare_all_pairs(texts: list[str | None], join: JaccardJoin) -> list[tuple]:
    sets = [shingles(text, join.words) for text in texts]
    labels, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= join.percent * len(
            sets[a] | sets[b]
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
    return list(zip(range(len(texts)), map(len, sets), labels, degrees))


def make_near_duplicates(count: int) -> list[str | None]:
    """Generate texts by slightly mutating earlier ones, so that many pairs are near the threshold."""
    rng = random.Random(0)
    texts = [
        f"{random_text('header', 12)} {random_text(n, rng.choice([2, 30, 90]))}"
        for n in range(8)
    ]
    while len(texts) < count:
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            replacement = random_text(rng.random(), rng.randrange(3))
            words[pos : pos + rng.randrange(3)] = replacement.split()
        texts.append(" ".join(words))
    texts += [
        None,
        "",
        " \t",
        "a b",
        "A\x0bB ",
        "a\xa0b",
        "É",
        "é",
        "a b c d e",
        "a a a a a a a",
    ]
    return rng.sample(texts, len(texts))


@settings(max_examples=300)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=2, max_size=14),
    st.sampled_from([30, 80, 100]),
)
def test_prefix_tree_matches_brute_force(sets, percent):
    indexed_sets = sets[: len(sets) // 2]
    arrays = [np.array(sorted(members)) for members in sets]
    sizes = np.array([len(members) for members in sets])
    matches = PrefixTree(arrays[: len(indexed_sets)], sizes).similar(
        arrays, sizes, percent
    )
    assert sorted((a, b) for a, probes in matches for b in probes) == [
        (a, b)
        for a, left in enumerate(indexed_sets)
        for b, right in enumerate(sets)
        if 100 * len(left & right) >= percent * len(left | right)
    ]


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(tree_tokens=3000, block_bytes=5000), JaccardJoin(words=2, percent=93)],
    ids=["small tasks", "other settings"],
)
def test_groups_and_link_counts_match_brute_force(join):
    texts = make_near_duplicates(400)
    expected = compare_all_pairs(texts, join)
    assert 20 < len({row[2] for row in expected}) < 350
    assert collect_sorted_rows(join.groups(documents(*texts))) == [
        row[:3] for row in expected
    ]
    assert (
        collect_sorted_rows(join.groups_with_link_counts(documents(*texts))) == expected
    )


def test_deduplicate_uses_inclusive_threshold_and_keeps_one_document_per_group():
    words = random_text(0, 104).split()
    other_words = random_text(1, 104).split()
    texts = [words[:84], words, other_words[:83], other_words, words]
    deduped_df = JaccardJoin().deduplicate(documents(*map(" ".join, texts), None, None))
    assert values(deduped_df, "doc_id") == [0, 2, 3, 5, 6]


def test_large_cluster_is_connected_with_linear_number_of_traversals(monkeypatch):
    words = random_text("family", 300).split()
    texts = [
        " ".join([*words[: n % 300], f"x{n}", *words[n % 300 + 1 :]])
        for n in range(1500)
    ]
    route_counts = []
    original_traverse = JaccardJoin._traverse

    def traverse_spy(self, nodes, routes, at_home):
        route_counts.append(routes.count())
        return original_traverse(self, nodes, routes, at_home)

    monkeypatch.setattr(JaccardJoin, "_traverse", traverse_spy)
    groups = JaccardJoin(tree_tokens=30_000).groups(documents(*texts))
    assert set(values(groups, "component_id")) == {0}
    assert sum(route_counts) <= len(texts)


def test_connected_components_resolves_long_chains_and_large_stars_across_partitions(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ]
    table = make_df("node long, parent long", *edges).toArrow()
    parents = connected_components(session.createDataFrame(table).repartition(8))
    star = [*range(1001, 1500), 5000]
    assert collect_sorted_rows(parents) == [(n, 0) for n in range(1, 200)] + [
        (n, 1000) for n in star
    ]


def test_corpus_groups_match_reference_sql(spark, corpus):
    result = near_copy_groups(spark, corpus.path).toArrow()
    assert_same_table(result, corpus.arrow(NEAR_COPY_GROUPS))
