"""Streaming inference with a saved classifier."""

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright.functions.columns import column
from tabwright.functions.scores import predicted_class
from tabwright.streaming.streams import start


@dataclass(frozen=True)
class ScoreTable:
    """A table with the id, ``probability`` and ``predicted`` class of every input row, appended exactly once."""

    spark: SparkSession
    output_dir: str
    id_col: str = "id"

    def follow(
        self, stream_df: DataFrame, model: Transformer, interval: str | None = None
    ) -> StreamingQuery:
        """Start a stateless streaming query that scores raw rows. ``model`` must output a ``probability`` column."""
        scores = model.transform(stream_df).select(
            column(self.id_col),
            "probability",
            predicted_class("probability").alias("predicted"),
        )
        writer = scores.writeStream.format("parquet").option(
            "path", f"{self.output_dir}/scores"
        )
        return start(self.spark, writer, self.output_dir, interval)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output_dir}/scores")
