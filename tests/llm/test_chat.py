"""Tests for conversation repair and formatting. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest

from starcast.llm import jobs
from starcast.llm.chat import format_conversations
from starcast.llm.kernels import turns
from starcast.llm.kernels.turns import RepairCosts
from starcast.sources.tables import read_table
from tests.llm.support import with_conflicting_columns

VALID_ROLE_PATTERN = re.compile("s?(ua)+")


def make_conversations(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def format_chatml(*messages: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def brute_force_min_cost(roles: str, costs: RepairCosts) -> int:
    """Return the minimum repair cost over all labelings, trying a merge or up to two empty turns after each turn."""
    insertions = ["", "u", "a", "ua"]

    def search(prefix: str, remaining: str) -> int:
        if not remaining:
            return min(
                (
                    costs.insert * len(suffix)
                    for suffix in insertions
                    if VALID_ROLE_PATTERN.fullmatch(prefix + suffix)
                ),
                default=10**6,
            )
        candidates = [10**6]
        for role in "sua":
            label_cost = (
                0
                if role == remaining[0]
                else costs.label if remaining[0] == "?" else costs.relabel
            )
            if prefix.endswith(role):
                candidates.append(
                    label_cost + costs.merge + search(prefix, remaining[1:])
                )
            for inserted in insertions:
                if re.fullmatch("s?(ua)*u?", prefix + inserted + role):
                    candidates.append(
                        label_cost
                        + costs.insert * len(inserted)
                        + search(prefix + inserted + role, remaining[1:])
                    )
        return min(candidates)

    return search("", roles)


@pytest.mark.parametrize(
    "costs",
    [RepairCosts(), RepairCosts(merge=9, insert=4, relabel=3), RepairCosts(5, 1, 9, 0)],
)
def test_repair_cost_matches_brute_force_minimum(costs):
    for roles in (
        roles for size in range(1, 5) for roles in product(range(4), repeat=size)
    ):
        steps, exit_costs = [costs.steps[role] for role in roles], costs.exit_costs(
            turns.ANY_EXIT
        )
        states = turns.viterbi_decode(steps, turns.START, exit_costs)
        cost = (
            sum(step[a][b] for step, a, b in zip(steps, states, states[1:]))
            + exit_costs[states[-1]]
        )
        assert cost == brute_force_min_cost(
            "".join("?sua"[role] for role in roles), costs
        )


def test_handles_each_repair_type_and_edge_cases(spark):
    long_text = "word " * 200_000
    rows = [
        *[(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")] * 2,
        *[(2, 0, "assistant", "hello"), (2, 5, " Human ", None)],
        *[(3, 0, "user", "q"), (3, 1, "system", "r")],
        *[(4, None, None, "last"), (4, 7, "user", long_text)],
        *[(None, 1, "assistant", "y <|im_end|>"), (None, 1, "user", "")],
    ]
    rendered = {
        row.conv_id: row
        for row in format_conversations(make_conversations(spark, rows)).collect()
    }
    assert {
        key: (row.text, row.n_merged, row.n_relabeled, row.n_inserted)
        for key, row in rendered.items()
    } == {
        1: (format_chatml(("user", "a\n\nb"), ("assistant", "c")), 1, 0, 0),
        2: (
            format_chatml(
                ("user", ""), ("assistant", "hello"), ("user", ""), ("assistant", "")
            ),
            0,
            0,
            2,
        ),
        3: (format_chatml(("user", "q"), ("assistant", "r")), 0, 1, 0),
        4: (format_chatml(("user", long_text), ("assistant", "last")), 0, 1, 0),
        None: (
            format_chatml(
                ("user", ""), ("assistant", "y <\N{ZERO WIDTH SPACE}|im_end|>")
            ),
            0,
            0,
            0,
        ),
    }
    assert [
        rendered[2].text[start:end] for start, end in rendered[2].assistant_spans
    ] == ["hello<|im_end|>", "<|im_end|>"]


def test_splitting_long_conversations_preserves_repair_cost(spark, as_if_large):
    rng = random.Random(3)
    sizes = {1: 60, None: 17, 3: 4, 4: 5}
    roles = ["user", "user", "assistant", "assistant", "system", None]
    rows = [
        (key, turn, rng.choice(roles), f"[{turn}]")
        for key, size in sizes.items()
        for turn in range(size)
    ]
    conversations = make_conversations(spark, rows + rows[:9])
    parts = format_conversations(conversations, turns_per_part=4).collect()
    for unsplit in format_conversations(conversations).collect():
        conv_parts = sorted(
            (part for part in parts if part.conv_id == unsplit.conv_id),
            key=lambda part: part.part,
        )
        text = "".join(part.text for part in conv_parts)
        messages = re.findall(
            r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL
        )
        assert (
            len(conv_parts) == conv_parts[0].n_parts == -(-sizes[unsplit.conv_id] // 4)
        )
        assert sum(part.cost for part in conv_parts) == unsplit.cost
        assert text == format_chatml(*messages) and VALID_ROLE_PATTERN.fullmatch(
            "".join(role[0] for role, _ in messages)
        )
        assert re.findall(r"\d+", text) == [
            str(turn) for turn in range(sizes[unsplit.conv_id])
        ]
        assistant_text = "".join(
            part.text[start:end]
            for part in conv_parts
            for start, end in part.assistant_spans
        )
        assert assistant_text == "".join(
            f"{content}<|im_end|>" for role, content in messages if role == "assistant"
        )


def test_job_preserves_text_and_produces_valid_role_sequences(spark, medium_dir):
    rendered = {
        row.conv_id: row for row in jobs.repaired_chats(spark, medium_dir).collect()
    }
    assert all(
        VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in row.roles))
        for row in rendered.values()
    )
    input_turns = read_table(spark, medium_dir, "conversations").collect()
    assert all(row.text in rendered[row.conv_id].text for row in input_turns)


def test_handles_empty_input(spark):
    assert format_conversations(make_conversations(spark, [])).collect() == []
