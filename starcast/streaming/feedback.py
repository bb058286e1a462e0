"""Ground-truth rating collection for live predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starcast.operators.feedback import (
    ATTRIBUTION_WINDOW,
    TIMELINE_SCHEMA,
    match_first_feedback,
)
from starcast.operators.joins import lookup
from starcast.schema import USER_ITEM_KEY
from starcast.sources.storage import Folder, materialize
from starcast.sources.versioned import AppendTable, BucketSpec, KeyedTable
from starcast.streaming.job import StreamJob


class RequestFeedback(StreamJob):
    """Matches each request in a ``build_timeline`` stream to the user's first subsequent rating of the item.

    Requests and ratings can both arrive late, and a late event can supersede a match. All input rows are
    therefore retained, and each batch rematches the requests it can affect. Reads are pruned to the buckets
    of the batch's users and to the batches whose latest event time is recent enough.
    """

    def __init__(
        self, output: Folder, attribution_window: timedelta = ATTRIBUTION_WINDOW
    ):
        super().__init__(output)
        self.patience = attribution_window
        self.arrivals = AppendTable(
            output / "arrivals",
            TIMELINE_SCHEMA,
            BucketSpec(output / "arrivals", "user_id"),
        )
        self.horizons = KeyedTable(
            output / "horizons", "batch long, latest timestamp_ntz", ["batch"]
        )
        schema = "request_id long, user_id long, item_id long, event_id long, rating double, delay_seconds long"
        self.matches = KeyedTable(output / "matches", schema, ["request_id"])

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.arrivals.write(version, batch_df.distinct())
        self.horizons.write(
            version,
            batch_df.agg(lit(version).alias("batch"), F.max("at").alias("latest")),
        )
        affected_pairs = materialize(
            batch_df.groupBy(USER_ITEM_KEY).agg(
                (F.min("at") - lit(self.patience)).alias("since")
            )
        )
        cutoff = affected_pairs.agg(F.min("since")).scalar()
        versions = [
            row.batch
            for row in self.horizons.read().filter(col("latest") >= cutoff).collect()
        ]
        recent = self.arrivals.read_versions(
            versions, self.arrivals.buckets.touched_by(affected_pairs)
        )
        recent = recent.filter(col("at") >= cutoff).drop("version")
        candidates = (
            lookup(recent, affected_pairs, USER_ITEM_KEY, "inner")
            .filter("at >= since")
            .drop("since")
        )
        self.matches.write(version, match_first_feedback(candidates, self.patience))

    def result(self) -> DataFrame:
        return self.matches.read()
