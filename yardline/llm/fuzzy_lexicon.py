"""Fuzzy matching of lexicon terms by intersecting Levenshtein automata with a trie.

Each state of the intersection holds the trie nodes reachable from the input so far, with their edit
distances. The states are precomputed into a transition table (Schulz and Mihov, "Fast String Correction
with Levenshtein Automata", 2002), so matching costs one lookup per character regardless of lexicon
size and is vectorized over arrays of words.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yardline.llm import ragged

MAX_EDITS = 2
NO_TERM = -1

State = frozenset[tuple[int, int]]


class Term(NamedTuple):
    """A whole word, or a stem that matches with any suffix."""

    text: str
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        """Maximum edit distance allowed. Short terms must match exactly, as they resemble too many words."""
        if self.is_stem:
            return int(len(self.text) >= 6)
        return (len(self.text) >= 4) + (len(self.text) >= 9)


class FuzzyLexicon:
    """A deterministic automaton that accepts every word within a term's ``max_edits``."""

    def __init__(self, terms: Sequence[Term]):
        trie = _Trie(terms)
        alphabet = sorted({char for term in terms for char in term.text})
        columns = {char: column for column, char in enumerate(alphabet, start=1)}
        self._columns = np.zeros(ord(max(alphabet, default="\0")) + 2, np.int32)
        self._columns[[ord(char) for char in columns]] = list(columns.values())
        states = [frozenset(), trie.close({0: 0})]
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        transitions = []

        def get_or_assign_id(state: State) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        for state in states:
            transitions.append(
                np.full(
                    len(alphabet) + 1, get_or_assign_id(trie.read(state, "")), np.int32
                )
            )
            for char in sorted(
                {char for node, _ in state for char in trie.children[node]}
            ):
                transitions[-1][columns[char]] = get_or_assign_id(
                    trie.read(state, char)
                )
        self._next = np.stack(transitions)
        self._edits, self._terms = np.array(
            [trie.best_match(state) for state in states], np.int32
        ).T

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (lowest on ties, ``NO_TERM`` if unmatched) and edit distance."""
        code_points = np.frombuffer(
            ragged.flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = ragged.lengths_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.ones(len(words), np.int32)
        cursors = offsets[:-1].copy()
        active = np.flatnonzero(np.diff(offsets))
        while len(active):
            columns = self._columns.take(code_points[cursors[active]], mode="clip")
            states[active] = self._next[states[active], columns]
            cursors[active] += 1
            active = active[
                (states[active] > 0) & (cursors[active] < offsets[active + 1])
            ]
        return self._terms[states], self._edits[states]


class _Trie:
    """A trie with integer node IDs. A node's edit budget is the largest ``max_edits`` of any term through it."""

    def __init__(self, terms: Sequence[Term]):
        self.children: list[dict[str, int]] = [{}]
        self._budgets = {0: 0}
        self._endings: dict[int, list[tuple[int, Term]]] = {}
        self._open_ends: dict[int, int] = {}
        for index, term in enumerate(terms):
            path = [0]
            for char in term.text:
                path.append(self._follow(self.children[path[-1]], char))
            if term.is_stem:
                # A stem has a zero-cost epsilon transition to a wildcard node that accepts any suffix.
                path.append(self._follow(self._open_ends, path[-1]))
            self._budgets |= {
                node: max(self._budgets.get(node, 0), term.max_edits) for node in path
            }
            self._endings.setdefault(path[-1], []).append((index, term))
        self._reads_anything = set(self._open_ends.values())

    def read(self, state: State, char: str) -> State:
        """Return the next state after consuming ``char`` as an insertion, match or substitution."""
        distances: dict[int, int] = {}
        for node, edits in state:
            self._offer(distances, node, edits + (node not in self._reads_anything))
            for label, child in self.children[node].items():
                self._offer(distances, child, edits + (label != char))
        return self.close(distances)

    def close(self, distances: dict[int, int]) -> State:
        """Compute the epsilon closure by following deletions and stem-to-wildcard transitions."""
        pending = list(distances)
        for node in pending:
            edits = distances[node]
            pending += [
                child
                for child in self.children[node].values()
                if self._offer(distances, child, edits + 1)
            ]
            if node in self._open_ends:
                self._offer(distances, self._open_ends[node], edits)
        return frozenset(distances.items())

    def best_match(self, state: State) -> tuple[int, int]:
        """Return the edit distance and index of the closest term accepted in this state."""
        matches = (
            (edits, index)
            for node, edits in state
            for index, term in self._endings.get(node, ())
            if edits <= term.max_edits
        )
        return min(matches, default=(0, NO_TERM))

    def _follow(self, edges: dict, label: str | int) -> int:
        if label not in edges:
            edges[label] = len(self.children)
            self.children.append({})
        return edges[label]

    def _offer(self, distances: dict[int, int], node: int, edits: int) -> bool:
        improves = edits < distances.get(node, self._budgets[node] + 1)
        if improves:
            distances[node] = edits
        return improves
