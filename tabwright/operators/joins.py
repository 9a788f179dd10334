"""Join per-key statistics back to their source rows, handling high-cardinality and skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructField

from tabwright.functions.columns import ColumnOrName, column, columns
from tabwright.functions.numeric import sum_columns
from tabwright.functions.text import text
from tabwright.runtime import checkpoint, get_shuffle_partitions

BROADCAST_BYTES = 32 * 1024 * 1024
# A key is salted when it accounts for at least this fraction of the rows, so at most 1,000 keys are salted.
HOT_KEY_FRACTION = 0.001

_FIELD_BYTES = 16
_SALT_COL = "__salt"


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with few rows per key, together with its estimated size in bytes."""

    frame: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Checkpoint ``df`` and estimate its size."""
        return cls.in_place(checkpoint(df))

    @classmethod
    def in_place(cls, df: DataFrame) -> Self:
        """Estimate the size of a table that is cheap to re-read, without checkpointing it."""
        return cls(df, df.agg(_total_bytes(df)).first()[0] or 0)

    @classmethod
    def per[T](cls, df: DataFrame, name: str, values: Sequence[T]) -> dict[T, Self]:
        """Checkpoint ``df`` and split it into one lookup table per value of the low-cardinality column ``name``."""
        checkpointed_df = checkpoint(df)
        sizes = dict(
            checkpointed_df.groupBy(name).agg(_total_bytes(checkpointed_df)).collect()
        )
        return {
            value: cls(
                checkpointed_df.filter(col(name) == value).drop(name),
                sizes.get(value, 0),
            )
            for value in values
        }

    @property
    def is_empty(self) -> bool:
        return self.n_bytes == 0

    def select(self, *cols: ColumnOrName) -> Self:
        """Select and optionally rename columns, keeping the existing size estimate as an upper bound."""
        return replace(self, frame=self.frame.select(*columns(cols)))

    def attach(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        row_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Join this table to ``rows`` using null-safe equality on the join keys.

        The table is broadcast if its estimated size is at most ``BROADCAST_BYTES``. A larger table
        uses a shuffle join, with hot keys salted to reduce skew unless ``rows`` is streaming. Pass
        ``row_keys`` to detect hot keys from a DataFrame that is cheaper to compute than ``rows``.
        """
        lookup_df, keys = self.frame, list(keys)
        if self.n_bytes <= BROADCAST_BYTES:
            lookup_df = broadcast(lookup_df)
        elif not rows.isStreaming:
            n_salts = _salts_per_key(rows if row_keys is None else row_keys, keys)
            # Salting by source partition ID distributes even duplicate rows and is stable across task retries.
            rows = rows.withColumn(_SALT_COL, spark_partition_id() % n_salts)
            lookup_df = lookup_df.withColumn(
                _SALT_COL, explode(sequence(lit(0), n_salts - 1))
            )
            keys.append(_SALT_COL)
        key_aliases = {key: f"__side_key_{index}" for index, key in enumerate(keys)}
        join_conditions = [
            column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        return rows.join(
            lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
        ).drop(_SALT_COL, *key_aliases.values())


def _total_bytes(df: DataFrame) -> Column:
    def estimate_field_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, NumericType):
            return lit(_FIELD_BYTES)
        return zeroifnull(octet_length(text(field.name))).cast("long") + _FIELD_BYTES

    return F.sum(sum_columns(map(estimate_field_bytes, df.schema)))


def _salts_per_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the salt count: the number of shuffle partitions for hot keys in ``rows``, and 1 for other keys."""
    key_hash = xxhash64(
        *[column(key).cast(rows.schema.toNullable()[key].dataType) for key in keys]
    )
    hot_key_hashes = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    return when(
        key_hash.isin(hot_key_hashes), get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
