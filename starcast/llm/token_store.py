"""Compressed on-disk storage for a tokenized corpus, with random access to individual documents.

Each document's token ids are stored as one zstandard frame. Short documents compress poorly on their own, so all
frames share a dictionary trained on serialized id arrays. A store is a folder containing:

- ``shards/shard-N.zst``: the concatenated frames, in ascending ``doc_id`` order across shards
- ``index``: each document's ``start`` in the token stream, ``n_tokens``, ``shard``, ``offset`` and ``n_bytes``
- ``manifest``: the dictionary and its SHA-256, the tokenizer's SHA-256, the id width and the end-of-document id

The manifest is written last and serves as the commit marker.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from starcast.llm.kernels.frames import read_frames, write_shard
from starcast.llm.rows import doc_id, uniform, text_or_empty
from starcast.llm.tokens import Tokenizer
from starcast.session import shuffle_partitions
from starcast.sources.storage import Folder, materialize

INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard int, offset long, n_bytes long"
)


@dataclass(frozen=True)
class Compression:
    """Zstandard settings. Dictionary training uses up to ``max_samples`` texts of up to ``max_sample_bytes`` each."""

    level: int = 3
    dictionary_bytes: int = 112_640
    max_samples: int = 2_000
    max_sample_bytes: int = 8_192


def train_dictionary(
    texts: DataFrame, tokenizer: Tokenizer, compression: Compression
) -> bytes:
    """Train a compression dictionary on short documents, falling back to the raw samples if there are too few."""
    fraction = compression.max_samples / max(texts.count(), 1)
    short_texts = texts.filter(
        (uniform("doc_id") < fraction)
        & (octet_length("text") <= compression.max_sample_bytes)
    )
    sampled_texts = materialize(
        short_texts.select("text")
        .orderBy(xxhash64("text"))
        .limit(compression.max_samples)
    )
    samples = sorted(
        sampled_texts.select(tokenizer.ids(texts.sparkSession, col("text")))
        .toArrow()[0]
        .to_pylist()
    )
    try:
        size = compression.dictionary_bytes
        level = compression.level
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join([bytes(8), *samples])[: compression.dictionary_bytes]


def _sort_by_id(texts: DataFrame) -> DataFrame:
    # Break id ties by text hash. The source partition id is only a salt, so heavily duplicated rows can span shards.
    sort_keys = asc_nulls_last("doc_id"), "text_hash", "origin"
    keyed = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    return keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _with_global_starts(entries: DataFrame) -> DataFrame:
    """Offset each ``start`` by the tokens in earlier shards. The window and broadcast handle one row per write task."""
    totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select(
        "shard",
        (F.sum("total").over(Window.orderBy("shard")) - col("total")).alias("before"),
    )
    global_entries = entries.join(broadcast(offsets), "shard").withColumn(
        "start", expr("start + before")
    )
    return global_entries.select(entries.columns)


@dataclass(frozen=True)
class TokenStore:
    folder: Folder
    dictionary: bytes
    id_bytes: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        tokenizer: Tokenizer,
        folder: Folder,
        compression: Compression = Compression(),
    ) -> TokenStore:
        """Tokenize all texts, untruncated, into a new store. Raises if ``folder`` already holds a complete store.

        Every row becomes a document, including duplicates. A null or empty text yields only the end-of-document
        id. Null ids sort last, and rows with the same id are ordered by text hash. Empty input produces an empty
        store. Other columns are ignored.
        """
        if folder.has("manifest"):
            raise FileExistsError(f"{folder.path} already holds a token store")
        spark = docs.sparkSession
        id_bytes = tokenizer.id_bytes
        level = compression.level
        texts = docs.select(doc_id(), text_or_empty().alias("text"))
        dictionary = train_dictionary(texts, tokenizer, compression)
        shards_uri = Folder(spark, folder.claim("shards")).uri
        encode = tokenizer.encoder(spark)
        entries = _sort_by_id(texts).mapInArrow(
            lambda batches: write_shard(
                batches, encode, shards_uri, dictionary, level, id_bytes
            ),
            INDEX_SCHEMA,
        )
        folder.write("index", _with_global_starts(materialize(entries)))
        manifest = {
            "dictionary": dictionary,
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": tokenizer.sha256,
            "id_bytes": id_bytes,
            "end_id": tokenizer.end_id,
        }
        folder.write(
            "manifest", spark.createDataFrame(pa.Table.from_pylist([manifest]))
        )
        return cls(folder, dictionary, id_bytes)

    @classmethod
    def open(cls, folder: Folder) -> TokenStore:
        manifest = folder.read("manifest").first()
        if (
            hashlib.sha256(manifest.dictionary).hexdigest()
            != manifest.dictionary_sha256
        ):
            raise ValueError(f"The dictionary of {folder.path} does not match its hash")
        return cls(folder, bytes(manifest.dictionary), manifest.id_bytes)

    @property
    def index(self) -> DataFrame:
        return self.folder.read("index", INDEX_SCHEMA)

    def read(self, condition: Column | str = "true", id_bytes: int = 4) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for index entries matching ``condition``.

        Only the matching frames are read. ``token_ids`` holds little-endian unsigned integers of ``id_bytes`` bytes.
        """
        if id_bytes < self.id_bytes:
            raise ValueError(f"The ids of this store need {self.id_bytes} bytes")
        shards_uri = (self.folder / "shards").uri
        dictionary = self.dictionary
        stored_id_bytes = self.id_bytes
        entries = self.index.filter(condition).repartitionById(
            shuffle_partitions(self.folder.spark), "shard"
        )
        return entries.sortWithinPartitions("shard", "offset").mapInArrow(
            lambda batches: read_frames(
                batches, shards_uri, dictionary, stored_id_bytes, id_bytes
            ),
            "doc_id long, start long, n_tokens long, token_ids binary",
        )
