"""Chat role state machine, minimum-cost conversation repair via Viterbi decoding, and chat template rendering."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa

# A state is the role of the current turn. In input turns, START represents an unknown role.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLE_NAMES = (None, "system", "user", "assistant")
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
FINAL_STATE = ASSISTANT

# Sentinel exit state: use whichever state ends the conversation at the lowest total cost.
ANY_EXIT = -1
INFINITE_COST = 1 << 60
PARTS_PER_BATCH = 64

# Transition costs, indexed by [source][target].
Matrix = Sequence[Sequence[int]]


def _find_shortest_path(source: int, target: int) -> tuple[int, ...] | None:
    """Return the shortest non-empty role sequence from ``source`` (exclusive) to ``target``, or None if unreachable."""
    paths = [(state,) for state in ALLOWED_TRANSITIONS[source]]
    for path in paths:
        if path[-1] == target:
            return path
        paths += [
            (*path, state)
            for state in ALLOWED_TRANSITIONS[path[-1]]
            if state not in path
        ]
    return None


SHORTEST_PATHS = [
    [_find_shortest_path(source, target) for target in STATES] for source in STATES
]
CLOSING_PATHS = [
    () if state == FINAL_STATE else SHORTEST_PATHS[state][FINAL_STATE]
    for state in STATES
]


@dataclass(frozen=True)
class RepairCosts:
    """Integer costs to merge adjacent turns, insert an empty turn, change a role, or fill in a missing role."""

    merge: int = 2
    insert: int = 3
    relabel: int = 6
    label: int = 1

    def _opening(self, source: int, target: int) -> int:
        path = SHORTEST_PATHS[source][target]
        return INFINITE_COST if path is None else self.insert * (len(path) - 1)

    def merges(self, source: int, target: int) -> bool:
        return source == target != START and self.merge <= self._opening(source, target)

    def _step(self, role: int, source: int, target: int) -> int:
        label_cost = (
            0 if role == target else self.label if role == START else self.relabel
        )
        return label_cost + (
            self.merge if self.merges(source, target) else self._opening(source, target)
        )

    @cached_property
    def steps(self) -> list[Matrix]:
        """Transition cost matrices for a single input turn, indexed by its role."""
        return [
            [
                [self._step(role, source, target) for target in STATES]
                for source in STATES
            ]
            for role in STATES
        ]

    def exit_costs(self, exit_state: int) -> list[int]:
        if exit_state == ANY_EXIT:
            return [self.insert * len(closing_path) for closing_path in CLOSING_PATHS]
        return [0 if state == exit_state else INFINITE_COST for state in STATES]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters used to render turns. Defaults to ChatML."""

    opener: str = "<|im_start|>"
    closer: str = "<|im_end|>"
    merge_separator: str = "\n\n"

    def escape(self, text: str) -> str:
        """Insert a zero-width space into any delimiters in the text to prevent turn injection."""
        for marker in (self.opener, self.closer):
            text = text.replace(marker, f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}")
        return text


def _compute_forward_costs(
    matrices: Sequence[Matrix], entry_state: int
) -> list[list[int]]:
    """Return the minimum cost of reaching each state, before the first step and after every step."""
    costs = [[0 if state == entry_state else INFINITE_COST for state in STATES]]
    for matrix in matrices:
        costs.append(
            [
                min(INFINITE_COST, *map(sum, zip(costs[-1], incoming_costs)))
                for incoming_costs in zip(*matrix)
            ]
        )
    return costs


def min_plus_product(matrices: Sequence[Matrix]) -> Matrix:
    """Combine consecutive transition cost matrices into one using the min-plus product."""
    return [_compute_forward_costs(matrices, entry_state)[-1] for entry_state in STATES]


def viterbi_decode(
    matrices: Sequence[Matrix], entry_state: int, exit_costs: Sequence[int]
) -> list[int]:
    """Return a minimum-cost state path, including the entry state. Backtracking picks the lowest state on ties."""
    forward_costs = _compute_forward_costs(matrices, entry_state)
    states = [
        min(STATES, key=lambda state: forward_costs[-1][state] + exit_costs[state])
    ]
    for prev_costs, matrix in zip(forward_costs[-2::-1], reversed(matrices)):
        states.append(
            min(STATES, key=lambda state: prev_costs[state] + matrix[state][states[-1]])
        )
    return states[::-1]


class Transcript:
    """Accumulates rendered text and the assistant spans used as training targets."""

    def __init__(self, template: ChatTemplate, state: int):
        self.template, self.state = template, state
        self.parts = []
        self.roles = []
        self.spans = []
        self.length = 0

    def write(self, text: str, spoken: bool = True) -> None:
        if text and spoken and self.state == ASSISTANT:
            if not self.spans or self.spans[-1]["stop"] < self.length:
                self.spans.append({"start": self.length})
            self.spans[-1]["stop"] = self.length + len(text)
        self.parts.append(text)
        self.length += len(text)

    def close(self) -> None:
        if self.state != START:
            self.write(self.template.closer)
            self.write("\n", spoken=False)

    def open(self, path: Sequence[int]) -> None:
        for state in path:
            self.close()
            self.state = state
            self.roles.append(ROLE_NAMES[state])
            self.write(f"{self.template.opener}{ROLE_NAMES[state]}\n", spoken=False)


def _render_part(part: dict, costs: RepairCosts, template: ChatTemplate) -> dict:
    matrices = [costs.steps[turn["role"]] for turn in part["turns"]]
    states = viterbi_decode(matrices, part["entry"], costs.exit_costs(part["exit"]))
    transcript = Transcript(template, part["entry"])
    stats = Counter(n_merged=0, n_relabeled=0, n_inserted=0, cost=0)
    for turn, matrix, source, target in zip(
        part["turns"], matrices, states, states[1:]
    ):
        stats.update(cost=matrix[source][target], n_relabeled=turn["role"] != target)
        if costs.merges(source, target):
            stats["n_merged"] += 1
            transcript.write(template.merge_separator if turn["text"] else "")
        else:
            stats["n_inserted"] += len(SHORTEST_PATHS[source][target]) - 1
            transcript.open(SHORTEST_PATHS[source][target])
        transcript.write(template.escape(turn["text"]))
    if part["part"] == part["n_parts"] - 1:
        closing_path = CLOSING_PATHS[states[-1]]
        stats.update(
            cost=costs.insert * len(closing_path), n_inserted=len(closing_path)
        )
        transcript.open(closing_path)
        transcript.close()
    return {
        **{name: part[name] for name in ("conv_id", "part", "n_parts")},
        **{
            "text": "".join(transcript.parts),
            "roles": transcript.roles,
            "assistant_spans": transcript.spans,
        },
        **stats,
    }


def render_parts(
    batches: Iterator[pa.RecordBatch],
    costs: RepairCosts,
    template: ChatTemplate,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), PARTS_PER_BATCH):
            parts = batch[start : start + PARTS_PER_BATCH].to_pylist()
            yield pa.RecordBatch.from_pylist(
                [_render_part(part, costs, template) for part in parts], schema
            )
