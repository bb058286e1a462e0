"""Helpers for joining results back to documents while minimizing text shuffles and avoiding data skew.

Only built-in Spark functions are used here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starcast.session import shuffle_partitions
from starcast.sources.storage import materialize

# Maximum size of the bitmap filter in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 20


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def identity() -> Column:
    """Return a composite key of ID and text hash that distinguishes documents with duplicate or null IDs.

    Only duplicate rows share a key. Keys sort by ID, nulls last.
    """
    return struct(
        isnull("doc_id").alias("anonymous"),
        doc_id(),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def split_by_key_bitmap(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that match no key and rows that may match one.

    Keys are hashed into a fixed-size bitmap (a single-hash Bloom filter). False positives increase as it fills.
    """
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(f"pmod({hash_sql} >> 6, {SIEVE_WORDS})")
    mask = expr(f"shiftleft(1L, int({hash_sql} & 63))")
    bitmap = materialize(
        keys.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(mask).alias("sieve_bits")
        )
    )
    probed = df.join(broadcast(bitmap), word_index == col("sieve_word"), "left")
    is_absent = coalesce("sieve_bits", lit(0)).bitwiseAND(mask) == 0
    return probed.filter(is_absent).select(df.columns), probed.filter(
        ~is_absent
    ).select(df.columns)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting the join keys to mitigate skew.

    Lookup rows are replicated only for salt values that occur with their key, so rare keys add little overhead.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(spread_by), lit(4 * shuffle_partitions(df.sparkSession)))
    )
    replicated_lookup = (
        salted.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def keep_representatives(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Drop documents listed in ``members`` that are not their group's ``representative``, preserving all columns.

    Members are matched on ``identity``. Duplicate rows of a representative are reduced to one.
    """
    keyed_docs = docs.select(identity().alias("identity"), struct("*").alias("row"))
    unmatched, candidates = split_by_key_bitmap(keyed_docs, members.select("identity"))
    keys_to_drop = members.filter("NOT representative").select("identity").distinct()
    deduplicated = candidates.dropDuplicates(["identity"]).join(
        keys_to_drop, "identity", "left_anti"
    )
    return unmatched.union(deduplicated).select("row.*")
