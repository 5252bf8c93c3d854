"""Fuzzy lexicon lookup by intersecting a Levenshtein automaton with the lexicon's trie.

Each state holds the minimum edit distance to every trie node reachable with the characters read so far.
States are built lazily and their transitions are cached in a table, so all words in a chunk advance together
with one array lookup per character. A word is pruned as soon as no node is reachable, regardless of the size
of the lexicon.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from redtag.llm.words import CharacterTable

NO_TERM = -1

_START = 1
_UNKNOWN = -1
_MAX_CACHED_STATES = 100_000


class Term(NamedTuple):
    """A lexicon entry matched within ``max_edits`` edits. A stem also matches as a prefix of longer words."""

    text: str
    max_edits: int
    is_stem: bool = False


@dataclass
class _TrieNode:
    """``budget`` is the largest ``max_edits`` in this subtree. ``ending`` points to a stem's wildcard suffix node."""

    children: dict[int, int] = field(default_factory=dict)
    budget: int = 0
    term: int = NO_TERM
    ending: int | None = None
    is_ending: bool = False


class LexiconAutomaton:
    """Matches each word to the term with the smallest edit distance; ties go to the earlier term."""

    def __init__(self, terms: Sequence[Term]):
        self._terms = terms
        letters = sorted({letter for term in terms for letter in term.text})
        self._alphabet = {
            letter: symbol for symbol, letter in enumerate(letters, start=1)
        }
        self._symbols = CharacterTable(self._symbol)
        self._nodes = [_TrieNode()]
        for term_id in reversed(range(len(terms))):
            self._insert(term_id)
        self._forget_states()

    def _symbol(self, letter: str) -> int:
        return self._alphabet.get(letter, 0)

    def _insert(self, term_id: int) -> None:
        term = self._terms[term_id]
        path = [self._nodes[0]]
        for letter in term.text:
            child = path[-1].children.setdefault(
                self._alphabet[letter], len(self._nodes)
            )
            if child == len(self._nodes):
                self._nodes.append(_TrieNode())
            path.append(self._nodes[child])
        if term.is_stem:
            path[-1].ending = len(self._nodes)
            self._nodes.append(_TrieNode(is_ending=True))
            path.append(self._nodes[-1])
        path[-1].term = term_id
        for node in path:
            node.budget = max(node.budget, term.max_edits)

    def _forget_states(self) -> None:
        self._states: list[tuple[tuple[int, int], ...]] = []
        self._numbers: dict[tuple[tuple[int, int], ...], int] = {}
        self._transitions = np.full((2, len(self._alphabet) + 1), _UNKNOWN, np.int32)
        # Per state: the accepted term, its edit distance, and whether more characters can change either.
        self._verdicts = np.zeros((2, 3), np.int32)
        self._number([])
        self._number([(0, 0)])

    def _number(self, frontier: list[tuple[int, int]]) -> int:
        """Return the state id for the epsilon closure (deletions, stem suffixes) of the given (node, edits) pairs."""
        min_edits: dict[int, int] = {}
        while frontier:
            node_id, edits = frontier.pop()
            node = self._nodes[node_id]
            if edits < min_edits.get(node_id, node.budget + 1):
                min_edits[node_id] = edits
                if node.ending:
                    frontier.append((node.ending, edits))
                if edits < node.budget:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        state = tuple(sorted(min_edits.items()))
        if state not in self._numbers:
            self._remember(state)
        return self._numbers[state]

    def _remember(self, state: tuple[tuple[int, int], ...]) -> None:
        state_id = self._numbers[state] = len(self._states)
        self._states.append(state)
        if state_id == len(self._transitions):
            self._transitions = np.pad(
                self._transitions, ((0, state_id), (0, 0)), constant_values=_UNKNOWN
            )
            self._verdicts = np.pad(self._verdicts, ((0, state_id), (0, 0)))
        candidates = ((edits, self._nodes[node_id].term) for node_id, edits in state)
        accepted = [
            (edits, term)
            for edits, term in candidates
            if term != NO_TERM and edits <= self._terms[term].max_edits
        ]
        edits, term = min(accepted, default=(0, NO_TERM))
        self._verdicts[state_id] = (
            term,
            edits,
            not all(self._nodes[node_id].is_ending for node_id, _ in state),
        )

    def _successor(self, state_id: int, symbol: int) -> int:
        """Return the next state id after consuming ``symbol`` as an insertion, match or substitution."""
        frontier = []
        for node_id, edits in self._states[state_id]:
            node = self._nodes[node_id]
            frontier.append((node_id, edits + (not node.is_ending)))
            frontier += [
                (child, edits + (letter != symbol))
                for letter, child in node.children.items()
            ]
        return self._number(frontier)

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        width = self._transitions.shape[1]
        cells = states.astype(np.int64) * width + symbols
        successors = self._transitions.take(cells)
        if successors.min() != _UNKNOWN:
            return successors
        for state_id, symbol in (
            divmod(cell, width)
            for cell in np.unique(cells[successors == _UNKNOWN]).tolist()
        ):
            successor = self._successor(state_id, symbol)
            self._transitions[state_id, symbol] = successor
        return self._transitions.take(cells)

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the term id (or ``NO_TERM``) and edit distance for each non-empty word in ``code_points``."""
        if len(self._states) > _MAX_CACHED_STATES:
            self._forget_states()
        states = np.full(len(starts), _START, np.int32)
        active = np.arange(len(starts))
        positions = starts
        while len(active):
            states[active] = next_states = self._advance(
                states[active], self._symbols(code_points[positions])
            )
            still_active = (positions + 1 < ends[active]) & (
                self._verdicts[:, 2].take(next_states) == 1
            )
            active = active[still_active]
            positions = positions[still_active] + 1
        return self._verdicts[:, 0].take(states), self._verdicts[:, 1].take(states)
