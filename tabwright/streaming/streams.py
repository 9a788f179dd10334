"""Helpers for reading Parquet tables as streams and starting checkpointed streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabwright.runtime import apply_default_settings
from tabwright.sources.files import is_directory

# Backlogs are processed in micro-batches of this size, which limits how much data a hot key can send to one task.
MAX_BYTES_PER_BATCH = 8 * 1024**3
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the existing and new Parquet files in a directory, or a single Parquet file."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    if not is_directory(spark, path):
        # The file source accepts only directories and globs, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under ``output_dir``.

    By default the query processes all available data and stops. With a trigger ``interval`` such as "1 minute", it
    keeps running. These jobs use no watermark, so their state is unbounded. It is therefore kept on disk in RocksDB,
    unless the session already configures a state store provider.
    """
    writer = writer.option("checkpointLocation", f"{output_dir}/progress")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # The query copies the session config on start, so the temporary settings can be unset right afterwards.
    applied_settings = apply_default_settings(spark, ROCKSDB_SETTINGS)
    try:
        return writer.start()
    finally:
        for name in applied_settings:
            spark.conf.unset(name)
