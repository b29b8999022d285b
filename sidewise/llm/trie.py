"""A prefix tree of ordered sets for batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from sidewise.llm.batches import sizes_to_offsets

_MAX_PROBE_BITS = 1 << 28


class _Node(NamedTuple):
    """A path-compressed run of tokens, with pruning bounds for the sets in its subtree."""

    first_token: int
    tokens: np.ndarray
    most_remaining: int
    smallest_size: int
    ending: list[int]
    children: list["_Node"]


class PrefixTree:
    """A trie of non-empty, ascending token arrays that stores common prefixes once.

    A set's size may exceed its token count, because it also counts elements unique to that set.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._vocabulary, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        self._sizes = sizes
        self._roots: list[_Node] = []
        self._grow(
            np.split(ranks, sizes_to_offsets([len(tokens) for tokens in sets])[1:-1])
        )

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, probe indices) with Jaccard similarity >= ``threshold_pct`` percent."""
        batch_size = max(1, _MAX_PROBE_BITS // len(self._vocabulary))
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_index, matches in self._descend(
                probes[batch], sizes[batch], threshold_pct
            ):
                yield set_index, start + matches

    def _grow(self, paths: Sequence[np.ndarray]) -> None:
        sort_order = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        stack = [(self._roots, sort_order, 0)]
        while stack:
            siblings, set_indices, depth = stack.pop()
            for token, branch in groupby(
                set_indices, key=lambda i, pos=depth: paths[i][pos]
            ):
                subtree = list(branch)
                end = _common_prefix_length(paths[subtree[0]], paths[subtree[-1]])
                node = _Node(
                    first_token=token,
                    tokens=self._as_bits(paths[subtree[0]][depth:end]),
                    most_remaining=max(len(paths[i]) for i in subtree) - depth,
                    smallest_size=self._sizes[subtree].min(),
                    ending=[i for i in subtree if len(paths[i]) == end],
                    children=[],
                )
                siblings.append(node)
                stack.append((node.children, subtree[len(node.ending) :], end))

    def _descend(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the tree, accumulating each probe's overlap so shared prefixes are counted once.

        A subtree is pruned for a probe if its remaining tokens, or those of the subtree's longest
        set, cannot raise the overlap to the minimum required by the subtree's smallest set.
        """
        probe_ranks = [self._ranks(tokens) for tokens in probes]
        bitsets = np.stack([self._as_bits(ranks) for ranks in probe_ranks])
        vocab_size = len(self._vocabulary)
        flat_ranks = np.concatenate(
            [i * vocab_size + ranks for i, ranks in enumerate(probe_ranks)]
        )
        ends = sizes_to_offsets([len(ranks) for ranks in probe_ranks])[1:]

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return 100 * overlap >= threshold_pct * (sizes[active] + size - overlap)

        probe_indices = np.arange(len(probes))
        stack = [
            (root, probe_indices, np.zeros_like(probe_indices)) for root in self._roots
        ]
        while stack:
            node, active, overlap = stack.pop()
            remaining = ends[active] - flat_ranks.searchsorted(
                active * vocab_size + node.first_token
            )
            max_overlap = overlap + np.minimum(remaining, node.most_remaining)
            is_candidate = meets_threshold(max_overlap, active, node.smallest_size)
            if not is_candidate.any():
                continue
            active = active[is_candidate]
            node_overlap = np.bitwise_count(bitsets[active] & node.tokens).sum(
                axis=1, dtype=np.int64
            )
            overlap = overlap[is_candidate] + node_overlap
            for set_index in node.ending:
                matches = active[
                    meets_threshold(overlap, active, self._sizes[set_index])
                ]
                if len(matches):
                    yield set_index, matches
            stack += [(child, active, overlap) for child in node.children]

    def _ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each token, dropping out-of-vocabulary tokens."""
        indices = self._vocabulary.searchsorted(tokens)
        return indices[self._vocabulary.take(indices, mode="clip") == tokens]

    def _as_bits(self, ranks: np.ndarray) -> np.ndarray:
        mask = np.zeros(64 * (len(self._vocabulary) // 64 + 1), bool)
        mask[ranks] = True
        return np.packbits(mask).view(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
