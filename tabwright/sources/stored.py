"""Parquet tables with appends and upserts whose cost scales with the size of the change rather than the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import column, columns
from tabwright.operators.joins import LookupTable
from tabwright.operators.ordering import top_k
from tabwright.sources.files import get_size_in_bytes
from tabwright.sources.versions import Version, VersionedFolder

# A snapshot supersedes all earlier versions. A version tagged "since7" supersedes earlier versions numbered 7 or higher.
SNAPSHOT = "snapshot"
_SINCE_KEY = "since"


class AppendOnlyTable:
    """An append-only Parquet table with size-tiered compaction.

    Once ``compact_after`` parts have accumulated, the newest ones are compacted into one. An older part is included
    only if it is no larger than all newer parts combined. This bounds write amplification: a row is rewritten only
    when that doubles the size of its part, and the full table only after as many changes as it has rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_after: int = 24,
        sole_writer: bool = False,
    ):
        self.spark = spark
        self.compact_after = compact_after
        self.folder = VersionedFolder(spark, path, sole_writer)

    def exists(self) -> bool:
        return bool(self.folder.versions())

    def parts(self) -> list[Version]:
        """Return the versions that have not been superseded, oldest first."""
        parts = []
        for version in self.folder.versions():
            if version.tag == SNAPSHOT:
                parts = []
            elif (version.tag or "").startswith(_SINCE_KEY):
                parts = [
                    part
                    for part in parts
                    if part.number < int(version.tag.removeprefix(_SINCE_KEY))
                ]
            parts.append(version)
        return parts

    def read(self) -> DataFrame:
        return self._combined(self.parts())

    def _combined(self, parts: Sequence[Version]) -> DataFrame:
        return self._rows_of(parts)

    def _rows_of(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self.spark.read.parquet(*(version.path for version in versions))

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        self.folder.publish(df.write.parquet, tag)
        parts = self.parts()
        if sum(part.tag != SNAPSHOT for part in parts) >= self.compact_after:
            self._compact(parts)

    def _compact(self, parts: Sequence[Version]) -> None:
        sizes = [get_size_in_bytes(self.spark, part.path) for part in parts]
        start_index = next(
            (
                index
                for index in range(len(parts) - 1)
                if sizes[index] <= sum(sizes[index + 1 :])
            ),
            None,
        )
        if start_index is not None:
            tag = (
                f"{_SINCE_KEY}{parts[start_index].number}" if start_index else SNAPSHOT
            )
            self.folder.publish(self._combined(parts[start_index:]).write.parquet, tag)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping the write if ``batch_id`` is already committed."""
        tag = f"batch{batch_id}"
        if any(version.tag == tag for version in self.folder.versions()):
            # A replayed batch must still run for the stream to commit its state.
            df.write.format("noop").mode("append").save()
        else:
            self.append(df, tag)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose keys are not already in the table, so that reruns are idempotent."""
        self.append(
            df.join(self.read(), list(keys), "left_anti") if self.exists() else df
        )


class MergeOnReadTable(AppendOnlyTable):
    """A table that keeps the latest row per key, ordered by the ``recency`` columns with nulls treated as oldest.

    A merge writes only the incoming rows, and reads apply these deltas on top of the latest snapshot.
    Merges are therefore order-independent and idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        recency: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, **options)
        self.keys = list(keys)
        self.recency = list(recency)

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_k(
            df, self.keys, [column(name).desc() for name in self.recency], 1
        ).drop("place")

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists. The keys in ``df`` must be unique."""
        if not self.exists():
            self.append(df, SNAPSHOT)

    def read_seed(self) -> DataFrame:
        return self._rows_of(self.folder.versions()[:1])

    def merge(self, df: DataFrame) -> None:
        self.append(self._newest(df))

    def _combined(self, parts: Sequence[Version]) -> DataFrame:
        if len(parts) < 2:
            return self._rows_of(parts)
        if parts[0].tag != SNAPSHOT:
            return self._newest(self._rows_of(parts))
        # Shuffle only the snapshot rows whose keys appear in the deltas.
        snapshot = self._rows_of(parts[:1])
        deltas = self._rows_of(parts[1:])
        changed_keys = LookupTable.of(deltas.select(*columns(self.keys)).distinct())
        candidates = changed_keys.attach(snapshot, self.keys, "left_semi").unionByName(
            deltas
        )
        return changed_keys.attach(snapshot, self.keys, "left_anti").unionByName(
            self._newest(candidates)
        )
