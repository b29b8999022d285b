"""Suffix automata and vectorized greedy parsing of text blocks against an automaton."""

from typing import NamedTuple

import numpy as np

PADDING = 0


class SuffixAutomaton(NamedTuple):
    """A minimal automaton whose paths from state 0 correspond to the substrings of a text."""

    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton incrementally, with at most two states and three edges per byte."""
        edges: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0
        for byte in text:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = edges[state][byte]
            if lengths[target] > lengths[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and edges[state][byte] == target:
                    edges[state][byte] = clone
                    state = suffix_links[state]
        edge_list = [
            (source, *edge) for source, out in enumerate(edges) for edge in out.items()
        ]
        return cls(*np.array(edge_list, np.int32).reshape(-1, 3).T)


class PhraseCounter:
    """Counts the phrases in a greedy longest-match parse of text blocks against an automaton.

    Edges are stored in a transition table with one column per known byte. A missing transition
    restarts from state 0 and has the lowest bit of its entry set to count a new phrase.
    A byte outside the automaton's alphabet counts as its own phrase.
    """

    def __init__(self, automaton: SuffixAutomaton):
        alphabet = np.unique(automaton.labels)
        columns = np.ones(256, np.uint8)
        columns[PADDING] = 0
        columns[alphabet] = 2 + np.arange(len(alphabet))
        width = len(alphabet) + 2
        dead_state = int(automaton.targets.max(initial=0)) + 1

        table = np.full((dead_state + 1, width), 2 * width * dead_state, np.int32)
        from_root = automaton.sources == 0
        table[:, columns[automaton.labels[from_root]]] = (
            2 * width * automaton.targets[from_root]
        )
        table[:, 1:] |= 1
        table[automaton.sources, columns[automaton.labels]] = (
            2 * width * automaton.targets
        )
        self._columns = columns.tobytes()
        self._table = table.ravel()
        self._start = width * dead_state

    def count(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix. Columns are padded at the end."""
        steps = np.frombuffer(blocks.tobytes().translate(self._columns), np.uint8)
        states = np.full(blocks.shape[1], self._start, np.int32)
        phrase_counts = np.zeros_like(states)
        for symbols in steps.reshape(blocks.shape):
            transitions = self._table.take(states + symbols)
            phrase_counts += transitions & 1
            states = transitions >> 1
        return phrase_counts
