"""Upsert a stream of CSV deliveries into a training table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tabwright.features.cleaning import replace_non_finite_with_null
from tabwright.functions.columns import column, columns
from tabwright.runtime import cached, run_concurrently
from tabwright.sources.deliveries import (
    IS_OK,
    get_rejected_lines,
    filter_data_lines,
    parse_lines,
)
from tabwright.sources.stored import MergeOnReadTable
from tabwright.sources.tables import conform_to_schema
from tabwright.streaming.streams import start

# Names and types of the columns that determine the latest line, in order of precedence.
RECENCY_COLUMNS = {
    "exported_at": "timestamp_ntz",
    "file_id": "bigint",
    "line_no": "int",
}


@dataclass(frozen=True)
class DeliveryUpsertTable:
    """A persisted copy of a table into which the latest valid line per id is upserted, replacing the entire row.

    The result is unaffected by duplicates, late data, micro-batch boundaries and restarts. Each row's ``origin`` is
    "kept", "updated" or "inserted".
    """

    spark: SparkSession
    output_dir: str
    schema: str
    id_col: str = "id"

    def _table(self, **options) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark,
            f"{self.output_dir}/table",
            [self.id_col],
            list(RECENCY_COLUMNS),
            **options,
        )

    def _quarantine(self, **options) -> MergeOnReadTable:
        path = f"{self.output_dir}/quarantine"
        return MergeOnReadTable(
            self.spark, path, ["file_id", "line_no"], ["exported_at"], **options
        )

    def follow(
        self, lines: DataFrame, initial_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts the delivered lines.

        The first run seeds the table with a snapshot of ``initial_df``. Micro-batches never read that snapshot.
        """
        null_recency_cols = {
            name: lit(None).cast(data_type)
            for name, data_type in RECENCY_COLUMNS.items()
        }
        seed_df = replace_non_finite_with_null(
            conform_to_schema(initial_df, self.schema)
        ).withColumns(null_recency_cols)
        table = self._table(sole_writer=True)
        quarantine = self._quarantine(sole_writer=True)
        table.seed(seed_df)

        def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
            with cached(parse_lines(batch, self.schema, self.id_col)) as parsed:
                run_concurrently(
                    batch.sparkSession,
                    lambda: table.merge(
                        parsed.filter(IS_OK).select(*columns(seed_df.columns))
                    ),
                    lambda: quarantine.merge(get_rejected_lines(parsed, self.schema)),
                )

        return start(
            self.spark,
            filter_data_lines(lines).writeStream.foreachBatch(upsert_batch),
            self.output_dir,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the current rows with their ``origin`` and the ``exported_at`` of their source line."""
        table = self._table()
        current_df = table.read()
        is_unchanged = col("line_no").isNull()
        seed_ids = table.read_seed().select(
            column(self.id_col), lit("updated").alias("origin")
        )
        upserted = (
            current_df.filter(~is_unchanged)
            .join(seed_ids, self.id_col, "left")
            .fillna("inserted", ["origin"])
        )
        combined = (
            current_df.filter(is_unchanged)
            .withColumn("origin", lit("kept"))
            .unionByName(upserted)
        )
        return combined.select(
            *columns(current_df.drop(*RECENCY_COLUMNS).columns), "origin", "exported_at"
        )

    def read_quarantine(self) -> DataFrame:
        """Return the deduplicated rejected lines with their text and ``reason``."""
        return self._quarantine().read()
