"""Daily monitoring metrics per model, computed incrementally from the scoring log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, expr, lit, to_date, try_divide
from pyspark.sql.streaming import StreamingQuery

from tabwright.functions.columns import column
from tabwright.functions.scores import log_loss, predicted_class, probability
from tabwright.problem import Problem
from tabwright.runtime import cached
from tabwright.sources.stored import AppendOnlyTable
from tabwright.sources.versions import VersionedFolder
from tabwright.streaming.streams import start

_DAILY_GROUP_KEYS = ("score_date", "model")


@dataclass(frozen=True)
class DailyMetrics:
    """Row count, invalid score count, accuracy and log loss per ``score_date`` and ``model``.

    Duplicates are dropped no matter how late they arrive, and late rows update the day they were scored on.
    Each micro-batch appends partial aggregates, which are combined at read time.
    """

    spark: SparkSession
    output_dir: str

    def _table(self, **options) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.output_dir}/metrics", **options)

    def follow(
        self,
        scoring_log: DataFrame,
        labels: DataFrame,
        problem: Problem,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that updates the metrics from the scoring log.

        The first run loads the static ``labels`` table into the state store. Each micro-batch looks up only its own
        ids, so its cost is independent of the number of labels.
        """
        table = self._table(sole_writer=True)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                per_id = _aggregate_by_id(batch.filter("label IS NULL"))
                batch_labels = batch.filter("label IS NOT NULL").select("id", "label")
                table.append_batch(
                    _aggregate_by_day(per_id.join(batch_labels, "id", "left")), batch_id
                )

        scoring_log = scoring_log.select(
            "run_id",
            "model",
            column(problem.id_col).alias("id"),
            "probability",
            "scored_at",
        )
        deduplicated = scoring_log.dropDuplicates(["run_id", "model", "id"])
        combined = deduplicated.unionByName(
            self._labels_of(scoring_log, labels, problem), allowMissingColumns=True
        )
        return start(
            self.spark,
            combined.writeStream.outputMode("update").foreachBatch(process_batch),
            self.output_dir,
            interval,
        )

    def _labels_of(
        self, scoring_log: DataFrame, label_source: DataFrame, problem: Problem
    ) -> DataFrame:
        """Return a stream that emits one ``label`` row per labelled ``id`` in each micro-batch of the scoring log."""
        labels = (
            problem.labelled(label_source)
            .select(*map(column, problem.id_and_label))
            .toDF("id", "label")
        )
        snapshot = VersionedFolder(self.spark, f"{self.output_dir}/labels")
        if not snapshot.versions():
            snapshot.publish(labels.write.parquet)
        # This source has no rate limit, so all labels arrive in the first micro-batch.
        label_stream = self.spark.readStream.schema(labels.schema).parquet(
            snapshot.latest()
        )
        events = label_stream.unionByName(
            scoring_log.select("id", lit(True).alias("is_logged")),
            allowMissingColumns=True,
        )
        per_id = events.groupBy("id").agg(
            F.max("label").alias("label"), F.max("is_logged").alias("is_logged")
        )
        return per_id.filter("is_logged AND label IS NOT NULL").drop("is_logged")

    def read(self) -> DataFrame:
        counts = [
            F.sum(name).alias(name) for name in ("n_rows", "n_invalid", "n_labelled")
        ]
        means = {"accuracy": "n_right", "log_loss": "loss"}
        means = [
            try_divide(F.sum(total), F.sum("n_labelled")).alias(name)
            for name, total in means.items()
        ]
        return self._table().read().groupBy(*_DAILY_GROUP_KEYS).agg(*counts, *means)


def _aggregate_by_id(batch: DataFrame) -> DataFrame:
    """Count correct predictions and sum the log loss for both possible labels.

    Pre-aggregating before the label join limits skew by reducing a hot id to one row per day and model.
    """
    score = probability("probability")
    return batch.groupBy(to_date("scored_at").alias("score_date"), "model", "id").agg(
        count("*").alias("n_rows"),
        count(score).alias("n_valid"),
        array(*[count_if(predicted_class(score) == label) for label in (0, 1)]).alias(
            "hits"
        ),
        array(*[F.sum(log_loss(label, score)) for label in (0, 1)]).alias("losses"),
    )


def _aggregate_by_day(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy(*_DAILY_GROUP_KEYS).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_rows - n_valid) AS n_invalid"),
        expr("sum(IF(label IS NULL, 0, n_valid)) AS n_labelled"),
        expr("sum(get(hits, label)) AS n_right"),
        expr("sum(get(losses, label)) AS loss"),
    )
