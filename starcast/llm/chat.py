"""Render conversations as training text, repairing invalid role sequences at minimum cost.

A valid conversation has an optional system turn, then alternates between user and assistant, and ends with the
assistant. Dynamic programming over this state machine chooses which turns to merge or relabel and where to insert
empty ones. No text is dropped.

A long conversation is never collected in a single task. It is split into parts, each part is reduced to a
state transition cost matrix, and the matrices are combined by tree reduction. This determines the boundary states
on the minimum-cost path for the whole conversation, so each part can then be repaired independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    lower,
    trim,
    udf,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.llm.kernels.turns import (
    ANY_EXIT,
    ASSISTANT,
    START,
    SYSTEM,
    USER,
    RepairCosts,
    ChatTemplate,
    viterbi_decode,
    render_parts,
    min_plus_product,
)
from starcast.llm.rows import text_or_empty
from starcast.operators.joins import lookup
from starcast.operators.ordering import number_rows
from starcast.sources.storage import materialize

ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
}
TURNS_PER_PART = 512

PART_KEYS = ["conversation", "part"]
MATRIX_TYPE = "array<array<long>>"
RENDERED_SCHEMA = (
    "conv_id long, part long, n_parts long, text string, roles array<string>, "
    "assistant_spans array<struct<start int, stop int>>, n_merged int, n_relabeled int, n_inserted int, cost long"
)


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    role_name = lower(trim(col("role").cast("string")))
    role_cases = [
        when(role_name.isin(*aliases), role) for role, aliases in ROLE_ALIASES.items()
    ]
    return conversations.select(
        coalesce(col("conv_id").cast("string"), lit("")).alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce(*role_cases, lit(START)).alias("role"),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def _group_into_parts(turns: DataFrame) -> DataFrame:
    sorted_turns_sql = "sort_array(collect_set(struct(unnumbered, turn, role, text_hash, text))) AS turns"
    return turns.groupBy(PART_KEYS).agg(expr(sorted_turns_sql))


def _whole(parts: DataFrame) -> DataFrame:
    return parts.withColumns({"entry": lit(START), "exit": lit(ANY_EXIT)})


def _resolve_boundary_states(
    parts: DataFrame, costs: RepairCosts, fanout: int
) -> DataFrame:
    """Use each part's cost ``matrix`` to find its ``entry`` and ``exit`` states on the minimum-cost path."""
    sorted_matrices_sql = (
        "sort_array(collect_list(struct(part, matrix))).matrix AS matrices"
    )
    groups = parts.groupBy("conversation", expr(f"part DIV {fanout} AS parent")).agg(
        expr(sorted_matrices_sql)
    )
    groups = materialize(groups.withColumnRenamed("parent", "part"))
    if groups.where("part > 0").isEmpty():
        groups = _whole(groups)
    else:
        combined = groups.select(
            *PART_KEYS,
            udf(lambda matrices: min_plus_product(matrices), MATRIX_TYPE)(
                "matrices"
            ).alias("matrix"),
        )
        groups = groups.join(
            _resolve_boundary_states(combined, costs, fanout), PART_KEYS
        )
    viterbi_udf = udf(
        lambda matrices, entry_state, exit_state: viterbi_decode(
            matrices, entry_state, costs.exit_costs(exit_state)
        ),
        "array<int>",
    )
    return (
        groups.select(
            *PART_KEYS, viterbi_udf("matrices", "entry", "exit").alias("states")
        )
        .selectExpr("*", "posexplode(slice(states, 2, size(states))) AS (place, exit)")
        .selectExpr(
            "conversation",
            f"part * {fanout} + place AS part",
            "states[place] AS entry",
            "exit",
        )
    )


def _split_long_conversations(
    turns: DataFrame, costs: RepairCosts, turns_per_part: int
) -> DataFrame:
    numbered = number_rows(
        turns.distinct(), ["conversation"], ["unnumbered", "turn", "role", "text_hash"]
    )
    parts = materialize(
        _group_into_parts(
            numbered.withColumn("part", expr(f"(position - 1) DIV {turns_per_part}"))
        )
    )
    cost_matrix_udf = udf(
        lambda roles: min_plus_product([costs.steps[role] for role in roles]),
        MATRIX_TYPE,
    )
    states = _resolve_boundary_states(
        parts.select(*PART_KEYS, cost_matrix_udf("turns.role").alias("matrix")),
        costs,
        turns_per_part,
    )
    part_counts = materialize(
        parts.groupBy("conversation").agg(count("*").alias("n_parts"))
    )
    return lookup(parts, part_counts, "conversation").join(states, PART_KEYS)


def format_conversations(
    conversations: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render conversation turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per ``part`` of a conversation; most have a single part. Each row holds the ``text``, the
    ``roles`` of the turns that start in it, the ``assistant_spans`` to train on (character offsets), and the repair
    counts and ``cost``. Concatenating the parts' texts in order gives the full conversation.

    Turns are ordered by number (nulls last), then role, then text hash. Duplicate rows are dropped. A null or
    unknown role is assigned the lowest-cost role, null text is treated as empty, and long texts are kept intact.
    Turns with a null ``conv_id`` form one conversation. Empty input returns no rows, and other columns are ignored.
    """
    if turns_per_part < 2:
        raise ValueError("turns_per_part must be at least 2")
    short_conv_turns = turns = _normalize_turns(conversations)
    long_conv_ids = materialize(
        turns.groupBy("conversation")
        .count()
        .where(f"count > {turns_per_part}")
        .drop("count")
    )
    if has_long_convs := not long_conv_ids.isEmpty():
        short_conv_turns = lookup(turns, long_conv_ids, "conversation", "left_anti")
    parts = _whole(
        _group_into_parts(short_conv_turns.selectExpr("*", "0L AS part"))
    ).selectExpr("*", "1L AS n_parts")
    if has_long_convs:
        parts = parts.unionByName(
            _split_long_conversations(
                lookup(turns, long_conv_ids, "conversation", "left_semi"),
                costs,
                turns_per_part,
            )
        )
    schema = to_arrow_schema(StructType.fromDDL(RENDERED_SCHEMA))
    return parts.selectExpr(
        "try_cast(conversation AS long) AS conv_id",
        "part",
        "n_parts",
        "entry",
        "exit",
        "transform(turns, turn -> struct(turn.role AS role, turn.text AS text)) AS turns",
    ).mapInArrow(
        lambda batches: render_parts(batches, costs, template, schema), RENDERED_SCHEMA
    )
