"""Jobs that apply a fitted model to a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.coldstart import MeanModel
from starcast.operators.factors import FactorModel
from starcast.operators.knn import ItemKnn
from starcast.sources.storage import Folder, materialize
from starcast.sources.versioned import AppendTable, KeyedTable
from starcast.streaming.job import StreamJob, deduplicate_rating_events

RESPONSE_SCHEMA = (
    "request_id long, user_id long, item_id long, prediction double, source string"
)


class KnnScoring(StreamJob):
    """Scores each request with item k-NN or the cold-start fallback. A null user is treated as a cold start."""

    def __init__(self, output: Folder, model: ItemKnn):
        super().__init__(output, model.means.scale)
        self.model = model
        self.answers = AppendTable(output / "answers", RESPONSE_SCHEMA)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.answers.write(version, self.model.answer(batch_df))

    def result(self) -> DataFrame:
        return self.answers.read()


class AlsScoring(StreamJob):
    """Scores each request with a factor model or the cold-start fallback. A null user is treated as a cold start."""

    def __init__(self, output: Folder, factors: FactorModel, means: MeanModel):
        super().__init__(output, means.scale)
        self.factors = factors
        self.means = means
        self.answers = AppendTable(output / "answers", RESPONSE_SCHEMA)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        scored = (
            self.factors.narrowed_to(batch_df)
            .score(batch_df)
            .select(*batch_df.columns, "prediction")
        )
        self.answers.write(
            version, self.means.narrowed_to(batch_df).fill(scored, "als")
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class ErrorMonitor(StreamJob):
    """Tracks the daily RMSE of a fixed item k-NN model on ratings that arrive after it was fitted."""

    def __init__(self, output: Folder, model: ItemKnn):
        super().__init__(output, model.means.scale)
        self.model = model
        schema = "rated_on date, n_events long, rmse double, squared_error double"
        self.days = KeyedTable(output / "days", schema, ["rated_on"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_rating_events(stream, self.scale)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        sum_exprs = F.sum("n_events").alias("n_events"), F.sum("squared_error").alias(
            "squared_error"
        )
        errors = self.model.answer(batch_df).selectExpr(
            "date(rated_at) AS rated_on",
            "1L AS n_events",
            "pow(prediction - rating, 2) AS squared_error",
        )
        batch_totals = materialize(errors.groupBy("rated_on").agg(*sum_exprs))
        previous_totals = self.days.read(
            before=version, keys=batch_totals.select("rated_on")
        ).drop("rmse")
        totals = (
            batch_totals.unionByName(previous_totals)
            .groupBy("rated_on")
            .agg(*sum_exprs)
        )
        self.days.write(
            version, totals.selectExpr("*", "sqrt(squared_error / n_events) AS rmse")
        )

    def result(self) -> DataFrame:
        return self.days.read().drop("squared_error")
