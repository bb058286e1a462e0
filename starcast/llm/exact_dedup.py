"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Documents are grouped by length, then by prefix hash where lengths match. Only the remaining duplicate
candidates are hashed in full. Counts are pre-aggregated, and no text is shuffled for comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from starcast.llm.rows import doc_id, split_by_key_bitmap, salted_lookup, text_or_empty
from starcast.sources.storage import materialize

PREFIX_BYTES = 256


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1").select(*keys)


def split_duplicate_candidates(
    docs: DataFrame, payload: Column, prefix_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents proven unique by length or prefix, and the duplicate candidates with a full ``digest``."""
    content = text_or_empty().cast("binary")
    keyed_docs = docs.select(
        doc_id(),
        payload.alias("payload"),
        content.alias("content"),
        octet_length(text_or_empty()).alias("length"),
        xxhash64(substring(content, 1, prefix_bytes)).alias("prefix_hash"),
    )
    signatures = materialize(keyed_docs.select("length", "prefix_hash"))
    _, same_length = split_by_key_bitmap(
        signatures, _find_duplicate_keys(signatures, "length")
    )
    unique, candidates = split_by_key_bitmap(
        keyed_docs, _find_duplicate_keys(same_length, "length", "prefix_hash")
    )
    digest = unhex(sha2("content", 256)).alias("digest")
    return unique.select("doc_id", "payload"), candidates.select(
        "doc_id", "payload", digest
    )


def mark_exact_duplicates(
    docs: DataFrame, payload: Column | None = None, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the optional ``payload`` for each input row.

    Texts are compared byte for byte, and null text is treated as empty. Exactly one row per duplicate group is
    marked ``kept``: the one with the largest id, with ties broken arbitrarily. Null ids have the lowest priority.
    Digests cover the full text at any length, empty input returns no rows, and only ``payload`` reads other columns.
    """
    unique, candidates = split_duplicate_candidates(
        docs, lit(True) if payload is None else payload, prefix_bytes
    )
    # The row number distinguishes identical rows. Materialize it so that it stays stable across task retries.
    candidates = materialize(
        candidates.withColumn("row_number", monotonically_increasing_id())
    )
    groups = candidates.groupBy("digest").agg(
        F.max(struct("doc_id", "row_number")).alias("keeper"),
        count("*").alias("group_size"),
    )
    marked_candidates = salted_lookup(
        candidates, groups, ["digest"], spread_by="row_number"
    ).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row_number = keeper.row_number AS kept",
        "payload",
    )
    marked = marked_candidates.union(
        unique.selectExpr("doc_id", "doc_id AS keep_id", "1L", "true", "payload")
    )
    return marked.drop("payload") if payload is None else marked


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as ``kept``, with all columns unchanged."""
    return (
        mark_exact_duplicates(docs, struct("*"), prefix_bytes)
        .filter("kept")
        .select("payload.*")
    )
