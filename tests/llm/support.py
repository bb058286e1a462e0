"""Test documents and helpers. All text is synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    "row payload identity score kept keep_id group_size count salt digest length content fingerprint label high low "
    "weight spans topic draw probability n_tokens bucket position part place lot origin text_hash sieve_word "
    "conversation impacts block a.b `c`"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ko mi tu ren sal di vo"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples, optionally followed by language and source."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, blank and long texts, exact and near duplicates, and repeated rows and ids."""
    passage = generate_text(1, 60)
    base_text = generate_text(2, 1_500)
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \n\t ", "en", None),
        (None, generate_text(3, 50), "de", "books"),
        (None, passage, None, None),
        (None, None, None, None),
        (4, passage, "en", "web"),
        *[(5, generate_text(4, 70), "en", "web")] * 3,
        (6, generate_text(5, 40), "de", "web"),
        (6, generate_text(6, 40), "de", "books"),
        (-(2**63), f"Über {passage} 日本語 🙂", "fr", "books"),
        (2**63 - 1, base_text, "en", "books"),
        (7, base_text + " coda", "en", "web"),
        (8, base_text.upper(), "en", "web"),
        (0, f"{generate_text(7, 60_000)} {passage}", "en", "web"),
        (9, "a" * 3_000, "en", "web"),
        (
            10,
            "nul\0byte <|endoftext|> it's\n\n  spaced\N{NO-BREAK SPACE} out.  ",
            "en",
            "web",
        ),
    ]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def run_sql(statement: str, data_dir: str, table: str) -> pa.Table:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(statement).to_arrow_table()
