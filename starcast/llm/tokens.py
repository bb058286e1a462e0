"""Column expressions for tokenizing text."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, length, lit

from starcast.llm.kernels.encoder import encode


@dataclass(frozen=True)
class Tokenizer:
    """The JSON ``definition`` of a ``tokenizers`` tokenizer, and its end-of-document token id.

    Special token strings in a text are encoded as special tokens, unless ``special_as_text`` is set.
    """

    definition: str
    end_id: int
    special_as_text: bool = False

    @classmethod
    def load(
        cls,
        filename: str,
        end_id: int,
        folder: str | None = None,
        special_as_text: bool = False,
    ) -> Tokenizer:
        """Load a tokenizer file from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
        return cls(definition, end_id, special_as_text)

    @cached_property
    def id_bytes(self) -> int:
        """The byte width of a serialized token id: 2 if every id fits in 16 bits, otherwise 4."""
        max_id = max(
            self.end_id,
            *tokenizers.Tokenizer.from_str(self.definition).get_vocab().values(),
        )
        return 2 if max_id < 1 << 16 else 4

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.definition.encode()).hexdigest()

    def encoder(self, spark: SparkSession) -> Callable[[pa.Array], pa.Array]:
        """Return an executor-side function that encodes non-null texts in the same format as ``ids``."""
        broadcast = spark.sparkContext.broadcast(
            {"arguments": (self.definition, self.id_bytes, self.special_as_text)}
        )
        end_token = self.end_id.to_bytes(self.id_bytes, "little")
        return lambda texts: encode(texts, end_token, broadcast.value)

    def ids(self, spark: SparkSession, text: Column) -> Column:
        """Return the token ids followed by ``end_id``, as little-endian unsigned integers. Null is treated as empty."""
        return arrow_udf(self.encoder(spark), "binary")(coalesce(text, lit("")))

    def count(self, spark: SparkSession, text: Column) -> Column:
        """Return the token count, including the end-of-document token."""
        return (length(self.ids(spark, text)) / self.id_bytes).cast("long")
