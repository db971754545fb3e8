"""Fuzzy matching of words against a lexicon by edit distance, using Levenshtein automata over a trie."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

_MAX_CACHED_STATES = 100_000


class Match(NamedTuple):
    """The closest term and its edit distance (insertions, deletions, substitutions and adjacent transpositions)."""

    edits: int
    term: str


class _AutomatonState(NamedTuple):
    """The trie nodes reachable from the input consumed so far, each with its minimum edit count.

    ``swaps`` holds pending transpositions: positions reached if the next character completes the transposed pair.
    """

    positions: frozenset[tuple[int, int]]
    swaps: frozenset[tuple[str, int, int]]
    match: Match | None
    moves: dict


class FuzzyLexicon:
    """A deterministic automaton for the intersection of a term trie with the Levenshtein automaton.

    States and transitions are built lazily. Once they are cached, matching takes one lookup per character,
    regardless of lexicon size, and stops early when no term is reachable.
    """

    def __init__(self, max_edits_by_term: Mapping[str, int]):
        self._allowed = dict(max_edits_by_term)
        self._children: list[dict[str, int]] = [{}]
        self._most_edits = [max(self._allowed.values(), default=0)]
        self._terms: dict[int, str] = {}
        for term, edits in self._allowed.items():
            node = 0
            for char in term:
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._most_edits.append(0)
                self._most_edits[node] = max(self._most_edits[node], edits)
            self._terms[node] = term
        self._reset()

    def match(self, word: str) -> Match | None:
        """Return the closest term that is within its own edit limit, if any. Ties are broken lexicographically."""
        if len(self._states) > _MAX_CACHED_STATES:
            self._reset()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.positions:
                break
        return state.match

    def _reset(self) -> None:
        self._states: dict[tuple[frozenset, frozenset], _AutomatonState] = {}
        self._start = self._state([(0, 0)])

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        next_positions = [
            position for expected, *position in state.swaps if expected == char
        ]
        swaps = []
        for node, edits in state.positions:
            children = self._children[node]
            if edits < self._most_edits[node]:
                next_positions += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
                grandchildren = (
                    (expected, self._children[child].get(char))
                    for expected, child in children.items()
                )
                swaps += [
                    (expected, target, edits + 1)
                    for expected, target in grandchildren
                    if target
                ]
            if char in children:
                next_positions.append((children[char], edits))
        state.moves[char] = self._state(next_positions, frozenset(swaps))
        return state.moves[char]

    def _state(
        self,
        initial_positions: Iterable[tuple[int, int]],
        swaps: frozenset = frozenset(),
    ) -> _AutomatonState:
        """Get or create the state for the epsilon closure of these positions (reached by skipping term characters)."""
        min_edits: dict[int, int] = {}
        stack = list(initial_positions)
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._most_edits[node] + 1):
                min_edits[node] = edits
                if edits < self._most_edits[node]:
                    stack += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        positions = frozenset(min_edits.items())
        if (positions, swaps) not in self._states:
            candidates = (
                Match(edits, self._terms[node])
                for node, edits in positions
                if node in self._terms
            )
            best_match = min(
                (
                    match
                    for match in candidates
                    if match.edits <= self._allowed[match.term]
                ),
                default=None,
            )
            self._states[positions, swaps] = _AutomatonState(
                positions, swaps, best_match, {}
            )
        return self._states[positions, swaps]
