"""Read and write job outputs, with one versioned subdirectory per report, table or model."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import sha1, when
from pyspark.sql.types import StructType

from tabwright.features.base import FeatureTransformer
from tabwright.functions.columns import ColumnOrName, columns
from tabwright.functions.text import text
from tabwright.runtime import map_concurrently, create_local_df
from tabwright.sources.files import list_directory, write_text
from tabwright.sources.versions import VersionedFolder

# These options let any string round-trip: quotes are escaped by doubling, whitespace is preserved, fields
# may span lines, and only an unquoted empty field is null.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {
    "multiLine": True,
    "nullValue": "\0null\0",
    "mode": "FAILFAST",
    "recursiveFileLookup": True,
}


def _safe_folder_name(value: Column) -> Column:
    """Return the value if it is a portable directory name, otherwise its SHA-1 hash."""
    return when(value.rlike(r"\A[\w.-]{1,100}\z"), value).otherwise(sha1(value))


@dataclass(frozen=True)
class ReportWriter:
    """Writes named, versioned outputs. Reusing a name publishes a new version and leaves the previous one on disk."""

    spark: SparkSession
    path: str

    def entry(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def latest_paths(self) -> dict[str, str]:
        """Return the path of each report's latest version, for use by external readers."""
        versions_by_name = {
            name: self.entry(name).versions()
            for name in list_directory(self.spark, self.path)
        }
        return {
            name: versions[-1].path
            for name, versions in versions_by_name.items()
            if versions
        }

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        folder_per: str | None = None,
        order: Sequence[ColumnOrName] = (),
    ) -> str:
        """Write UTF-8 CSV files with headers, optionally partitioned by ``folder_per``, and return the output path.

        Setting ``order`` writes a single sorted file per partition, so use it only for reports of bounded size.
        """
        partition_cols = [f"by_{folder_per}"] if folder_per else []
        if folder_per:
            df = df.withColumn(partition_cols[0], _safe_folder_name(text(folder_per)))
        if order:
            # The writer preserves the sort order only if it starts with the partition column.
            df = df.repartition(1).sortWithinPartitions(
                *columns([*partition_cols, *order])
            )
        return self.entry(name).publish(
            df.write.partitionBy(*partition_cols).options(**CSV_DIALECT).csv
        )

    def write_rows(self, name: str, rows: Iterable[Sequence], schema: str) -> str:
        """Write a small collection of driver-side rows as a single CSV file."""
        return self.write_csv(
            name, create_local_df(self.spark, rows, schema).coalesce(1)
        )

    def write_csvs(self, reports: Mapping[str, DataFrame]) -> None:
        """Write multiple reports concurrently."""
        map_concurrently(
            self.spark, lambda name: self.write_csv(name, reports[name]), reports
        )

    def build_csvs(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent reports concurrently, and return DataFrames backed by the written files."""

        def build_report(name: str) -> DataFrame:
            report = builders[name]()
            return read_report(self.spark, self.write_csv(name, report), report.schema)

        return dict(
            zip(
                builders,
                map_concurrently(self.spark, build_report, builders),
                strict=True,
            )
        )

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        return read_report(self.spark, self.entry(name).latest(), schema)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        return self.spark.read.schema(df.schema).parquet(
            self.entry(name).publish(df.write.parquet)
        )

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        written = map_concurrently(
            self.spark, lambda name: self.write_table(name, tables[name]), tables
        )
        return dict(zip(tables, written, strict=True))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.entry(name).latest())

    def write_text(self, name: str, file_name: str, content: str) -> str:
        return self.entry(name).publish(
            lambda path: write_text(self.spark, f"{path}/{file_name}", content)
        )

    def save_model(self, name: str, model: FeatureTransformer) -> str:
        return self.entry(name).publish(model.write().session(self.spark).save)

    def load_model(self, name: str) -> FeatureTransformer:
        return (
            FeatureTransformer.read()
            .session(self.spark)
            .load(self.entry(name).latest())
        )

    @property
    def rounds_dir(self) -> str:
        """Checkpoint directory for boosting rounds, which lets a rerun resume training."""
        return f"{self.path}/boosting_rounds"


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the CSV reports under a path, with or without a byte order mark. Strings such as NA are not read as null.

    If the report is versioned, only the latest committed version is read.
    """
    if versions := VersionedFolder(spark, path).versions():
        path = versions[-1].path
    return (
        spark.read.schema(schema).options(**CSV_DIALECT, **CSV_READ_OPTIONS).csv(path)
    )
