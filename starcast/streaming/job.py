"""Shared infrastructure for streaming jobs: checkpoints, triggers and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcast.kernels.arrays import distinct_rows
from starcast.schema import RATING_COLUMNS, DEFAULT_SCALE, RatingScale
from starcast.sources.storage import Folder, materialize, scratch_scope

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoint in ``output`` and resume from there.

    Spark replays an uncommitted micro-batch with the same batch id after a restart. Replays are idempotent,
    because each batch writes the table version derived from its id and reads only earlier versions.
    """

    def __init__(self, output: Folder, scale: RatingScale = DEFAULT_SCALE):
        self.output = output
        self.scale = scale

    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, which runs in update mode with Spark-managed state."""
        return stream

    def capture(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch so it is evaluated once and downstream queries use adaptive execution."""
        return materialize(batch_df)

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        """Apply one materialized micro-batch of ``transform`` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute". By default, process available data and stop."""
        spark = self.output.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                self.write_batch(self.capture(batch_df), batch_id + 1)

        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.output / "progress").path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(process_batch)
        )
        if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        # State is unbounded without a watermark, so keep it on disk in RocksDB.
        # A query captures its config at startup, so the setting can be unset afterwards.
        spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(STATE_STORE_PROVIDER_KEY)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the ``result``."""
        self.start(stream).awaitTermination()
        return self.result()


def deduplicate_rating_events(events: DataFrame, scale: RatingScale) -> DataFrame:
    """Filter a stream to events with a valid rating and deduplicate them by ``event_id``."""
    valid_events = events.filter(scale.holds()).select(
        "event_id", *RATING_COLUMNS, "rated_at"
    )
    # Streaming deduplication has no map-side step, so deduplicate locally first to avoid skewing one task.
    return valid_events.mapInArrow(distinct_rows, valid_events.schema).dropDuplicates(
        ["event_id"]
    )
