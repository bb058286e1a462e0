"""Fuzzy matching with a lexicon trie intersected with Levenshtein automata (Schulz and Mihov, 2002)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

# A term ending in this marker is a stem: it matches by exact prefix, with no edits allowed.
STEM_MARKER = "-"
MAX_STATES = 50_000

# (trie node, edits used to reach it, pending character needed to complete a transposition)
Position = tuple[int, int, str]


class TrieAutomaton:
    """Matches a word against terms with per-term edit distance limits, in one table lookup per character.

    An edit is an insertion, deletion, substitution or adjacent transposition. A state is the set of trie positions
    reachable from the input so far. States are built lazily.
    """

    def __init__(self, max_edits: Mapping[str, int]):
        self.max_edits = max_edits
        self.children: list[dict[str, int]] = [{}]
        self.terms: dict[int, str] = {}
        self.stems: dict[int, str] = {}
        self.allowance: dict[int, int] = defaultdict(int)
        for term, edits in max_edits.items():
            path = [0]
            for char in term.removesuffix(STEM_MARKER):
                path.append(
                    self.children[path[-1]].setdefault(char, len(self.children))
                )
                if path[-1] == len(self.children):
                    self.children.append({})
            if term.endswith(STEM_MARKER):
                self.stems[path[-1]] = term
            else:
                self.terms[path[-1]] = term
                self.allowance.update(
                    {node: max(self.allowance[node], edits) for node in path}
                )
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[tuple[Position, ...], int] = {}
        self.states: list[tuple[Position, ...]] = []
        self.moves: list[dict[str, int]] = []
        self.accepted: list[tuple[tuple[str, int], ...]] = []
        self.dead, self.start = self._state([]), self._state([(0, 0, "")])

    def _state(self, reachable: list[Position]) -> int:
        """Get or create the state for these positions and those reachable by deleting characters from a term."""
        min_edits: dict[tuple[int, str], int] = {}
        for node, edits, pending in reachable:
            if edits <= self.allowance[node] and edits < min_edits.get(
                (node, pending), edits + 1
            ):
                min_edits[node, pending] = edits
                if not pending:
                    reachable += [
                        (child, edits + 1, "") for child in self.children[node].values()
                    ]
                    if edits == 0 and node in self.stems:
                        reachable.append((node, 0, STEM_MARKER))
        positions = tuple(
            sorted(
                (node, edits, pending) for (node, pending), edits in min_edits.items()
            )
        )
        if positions not in self.numbers:
            self.numbers[positions] = len(self.states)
            self.states.append(positions)
            self.moves.append({})
            self.accepted.append(tuple(filter(None, map(self._match, positions))))
        return self.numbers[positions]

    def _match(self, position: Position) -> tuple[str, int] | None:
        node, edits, pending = position
        if (edits, pending) == (0, STEM_MARKER):
            return self.stems[node], 0
        if (
            not pending
            and node in self.terms
            and edits <= self.max_edits[self.terms[node]]
        ):
            return self.terms[node], edits
        return None

    def _move(self, state: int, char: str) -> int:
        reachable = []
        for node, edits, pending in self.states[state]:
            if (edits, pending) == (0, STEM_MARKER):
                reachable.append((node, edits, pending))
            elif pending == char:
                reachable.append((node, edits, ""))
            elif not pending:
                reachable.append((node, edits + 1, ""))
                for expected, child in self.children[node].items():
                    reachable.append((child, edits + (expected != char), ""))
                    if char in self.children[child]:
                        reachable.append(
                            (self.children[child][char], edits + 1, expected)
                        )
        self.moves[state][char] = self._state(reachable)
        return self.moves[state][char]

    def matches(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return (term, edit distance) for every term that the word matches."""
        if len(self.states) > MAX_STATES:
            self._forget()
        state = self.start
        transitions = self.moves
        dead_state = self.dead
        for char in word:
            next_state = transitions[state].get(char)
            state = self._move(state, char) if next_state is None else next_state
            if state == dead_state:
                break
        return self.accepted[state]
