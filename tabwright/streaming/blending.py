"""Blend a row's predicted probabilities as soon as the scoring log has a score from every model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from tabwright.functions.columns import column
from tabwright.functions.scores import (
    blend_predictions,
    is_probability,
    predicted_class,
)
from tabwright.operators.alignment import is_complete, model_score
from tabwright.sources.stored import AppendOnlyTable
from tabwright.streaming.streams import start


@dataclass(frozen=True)
class BlendTable:
    """A table with one blended prediction per run and id.

    Each row is appended by the micro-batch that delivers its last missing score. Pending scores survive restarts.
    """

    spark: SparkSession
    output_dir: str
    id_col: str = "id"

    def _table(self, **options) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.output_dir}/blends", **options)

    def follow(
        self,
        scoring_log: DataFrame,
        models: Sequence[str],
        weights: Mapping[str, float] | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that averages the scores of ``models``, using ``weights`` if given."""
        blend = blend_predictions(models, weights)
        table = self._table(sole_writer=True)
        # current_timestamp() is constant within a micro-batch, even on replay. A row is emitted only in the batch where
        # its last missing model first arrives, so duplicates are ignored and one state row per id is enough.
        first_arrival_times = [
            F.min(when(col("model") == model, col("batch_time"))) for model in models
        ]
        should_emit = array_max(array(*first_arrival_times)) == F.max("batch_time")
        completed = (
            scoring_log.filter(
                col("model").isin(*models) & is_probability("probability")
            )
            .withColumn("batch_time", current_timestamp())
            .groupBy("run_id", column(self.id_col))
            .agg(
                *map(model_score, models),
                F.max("scored_at").alias("completed_at"),
                should_emit.alias("is_due"),
            )
            .filter(is_complete(models) & col("is_due"))
            .select(
                "run_id",
                column(self.id_col),
                blend.alias("probability"),
                predicted_class(blend, inclusive=True).alias("predicted"),
                "completed_at",
            )
        )
        writer = completed.writeStream.outputMode("update").foreachBatch(
            table.append_batch
        )
        return start(self.spark, writer, self.output_dir, interval)

    def read(self) -> DataFrame:
        return self._table().read()
