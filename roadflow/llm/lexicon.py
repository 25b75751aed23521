"""Fuzzy matching of words against a lexicon.

A Levenshtein automaton is intersected with a trie of the terms. Each state is the set of trie nodes reachable from
the input prefix, paired with their edit distances. States are built lazily and cached in a transition table, so a
whole batch of words advances with one array lookup per character.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from roadflow.llm.arrays import lengths_to_offsets

ANY_ENDING = "*"

_DEAD, _UNKNOWN = 0, -1
_State = frozenset[tuple[int, int]]


class LexiconAutomaton:
    """Matches each term within its maximum edit distance. A term ending in ``*`` matches as a prefix."""

    def __init__(self, allowed_edits: Mapping[str, int]):
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [max(allowed_edits.values(), default=0)]
        self._terms: dict[int, tuple[int, int]] = {}
        self._endings: set[int] = set()
        for term_idx, (term, max_edits) in enumerate(allowed_edits.items()):
            node = self._insert(term, max_edits)
            self._terms[node] = (term_idx, max_edits)
            if term.endswith(ANY_ENDING):
                self._endings.add(node)

        # The last symbol is a catch-all for characters that do not appear in any term.
        self._letters = [*sorted(set("".join(allowed_edits))), ""]
        self._code_points = pd.Index(
            [ord(char) for char in self._letters[:-1]], dtype=np.uint32
        )
        self._table = np.full((64, len(self._letters)), _UNKNOWN, np.int32)
        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._verdicts: list[tuple[int, int]] = []
        self._number({})
        self._start = self._number(self._closure([(0, 0)]))

    def match(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if none matches) and edit distance. Ties go to the first term."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._code_points.get_indexer(
            np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        )
        offsets = lengths_to_offsets(lengths)
        states = np.full(len(words), self._start)
        positions = offsets[:-1].copy()
        active = np.flatnonzero(lengths)
        while active.size:
            state = states[active]
            symbol = symbols[positions[active]]
            is_uncached = self._table[state, symbol] == _UNKNOWN
            for transition in set(
                zip(state[is_uncached].tolist(), symbol[is_uncached].tolist())
            ):
                next_state = self._number(self._step(*transition))
                self._table[transition] = next_state
            states[active] = self._table[state, symbol]
            positions[active] += 1
            active = active[
                (states[active] != _DEAD) & (positions[active] < offsets[active + 1])
            ]
        edits, term_indices = np.array(self._verdicts)[states].T
        return term_indices, edits

    def _insert(self, term: str, max_edits: int) -> int:
        node = 0
        for char in term:
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budgets.append(0)
            self._budgets[node] = max(self._budgets[node], max_edits)
        return node

    def _step(self, state: int, symbol: int) -> dict[int, int]:
        """Consume one input character as an insertion, a match or a substitution."""
        input_char, candidates = self._letters[symbol], []
        for node, edits in self._states[state]:
            candidates.append((node, edits + (node not in self._endings)))
            candidates.extend(
                (child, edits + (char != input_char))
                for char, child in self._children[node].items()
            )
        return self._closure(candidates)

    def _closure(self, stack: list[tuple[int, int]]) -> dict[int, int]:
        """Return the epsilon closure over deletions: the minimum edit distance to each node within its budget."""
        min_edits: dict[int, int] = {}
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                children = self._children[node].items()
                stack.extend(
                    (child, edits + (char != ANY_ENDING)) for char, child in children
                )
        return min_edits

    def _number(self, min_edits: dict[int, int]) -> int:
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terminals = (
                (edits, *self._terms[node])
                for node, edits in state
                if node in self._terms
            )
            self._verdicts.append(
                min(
                    (
                        (edits, term_idx)
                        for edits, term_idx, max_edits in terminals
                        if edits <= max_edits
                    ),
                    default=(0, -1),
                )
            )
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
        return self._numbers[state]
