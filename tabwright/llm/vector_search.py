"""Exact top-k search by inner product.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard
(``impact_index``) and searches it for one block of queries; the per-shard candidates are then merged per query. Nothing
is broadcast, so neither table is limited in size.
"""

import heapq
import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    forall,
    format_string,
    greatest,
    lit,
    pmod,
    raise_error,
    sequence,
    when,
)

from tabwright.functions.columns import column
from tabwright.llm.arrays import lengths_to_offsets, concat_ranges
from tabwright.llm.frames import has_duplicates
from tabwright.llm.impact_index import ImpactIndex
from tabwright.operators.ordering import top_k

# Target number of components per vector shard or query block.
CELL_COMPONENTS = 512 * 1024
# Total number of score accumulators per batch of queries run against an index.
ACCUMULATORS = 1024 * 1024

# Shorter vectors count as this dimension when sizing shards, which also bounds the rows per shard.
_MIN_DIMENSION = 32
# The inner product of two vectors within this squared norm fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18
# A vector with more than this multiple of the mean dimension would make the matrix mostly padding.
_MAX_DIMENSION_RATIO = 4


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, quantising every component x to ``floor(scale * x)``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and the integer ``score``. Ties go to the smaller id, and
    ``skip_own_id`` excludes the vector with the same id as the query. Shorter vectors are zero-padded. Rows are dropped
    only if their id or vector is null, or a component is null or not finite. Vectors of any dimension and magnitude are
    scored exactly, and the job fails only if a returned score would overflow 64 bits. Rows are deduplicated by id,
    keeping the smallest vector. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_components = F.sum(greatest(array_size(column(vector_col)), lit(_MIN_DIMENSION)))
    n_blocks, n_shards = (
        math.ceil((table.agg(n_components).first()[0] or 1) / CELL_COMPONENTS)
        for table in (queries, vectors)
    )

    def bucket_and_replicate(
        table: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        bucketed = _select_valid_vectors(table, id_col, vector_col).withColumn(
            bucket_col, pmod(F.hash("id"), lit(n_buckets))
        )
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        candidates = _top_k_candidates(
            _QuantisedVectors(block, scale),
            _QuantisedVectors(shard, scale),
            k + skip_own_id,
        )
        columns = np.concatenate([np.empty((4, 0), np.int64), *candidates], axis=1)
        return pa.table(list(columns), ["query_id", "vec_id", "score", "overflow"])

    shards = bucket_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    blocks = bucket_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    candidates = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score long, overflow long"
    )
    if skip_own_id:
        candidates = candidates.filter(col("query_id") != col("vec_id"))
    ranked = top_k(
        candidates, ["query_id"], [desc("overflow"), desc("score"), "vec_id"], k
    )
    error_message = format_string(
        "the score of %d against %d does not fit 64 bits", "query_id", "vec_id"
    )
    score = when(col("overflow") == 0, col("score")).otherwise(
        raise_error(error_message)
    )
    return ranked.select(
        "query_id", col("place").alias("rank"), "vec_id", score.alias("score")
    )


def _select_valid_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component.cast("double")) < math.inf

    rows = table.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    rows = rows.filter(col("id").isNotNull() & forall("vector", is_finite))
    return (
        rows.groupBy("id").agg(F.min("vector").alias("vector"))
        if has_duplicates(table, id_col)
        else rows
    )


class _QuantisedVectors:
    """Integer vectors sorted by id.

    ``ordinary`` indexes the vectors stored in ``matrix``, and ``outsize`` those that exceed the norm or dimension limit.
    """

    def __init__(self, table: pa.Table, scale: float):
        table = table.sort_by("id")
        vectors = table["vector"].combine_chunks()
        self.ids = table["id"].to_numpy()
        lengths = vectors.value_lengths().to_numpy()
        with np.errstate(over="ignore"):
            self.components = np.nan_to_num(
                np.floor(vectors.flatten().to_numpy().astype(float) * scale)
            )
            squared_norms = np.bincount(
                np.arange(len(table)).repeat(lengths),
                np.square(self.components),
                len(table),
            )
        in_bounds = (squared_norms <= _MAX_SQUARED_NORM) & (
            lengths <= _MAX_DIMENSION_RATIO * lengths.sum() / max(len(table), 1)
        )
        self.ordinary = np.flatnonzero(in_bounds)
        self.outsize = np.flatnonzero(~in_bounds)
        self.offsets = lengths_to_offsets(lengths)
        value_mask = (
            np.arange(lengths[in_bounds].max(initial=0)) < lengths[in_bounds, None]
        )
        self.matrix = np.zeros(value_mask.shape, np.int64)
        self.matrix[value_mask] = self.components[
            concat_ranges(self.offsets[:-1][in_bounds], lengths[in_bounds])
        ]

    @cached_property
    def unbounded(self) -> list[list[int]]:
        return [
            list(map(int, vector))
            for vector in np.split(self.components, self.offsets[1:-1])
        ]


def _top_k_candidates(
    queries: _QuantisedVectors, vectors: _QuantisedVectors, k: int
) -> Iterator[np.ndarray]:
    """Yield candidates that include each query's top ``k``, as arrays of query id, vector id, score and overflow sign."""
    width = min(queries.matrix.shape[1], vectors.matrix.shape[1])
    index = ImpactIndex(vectors.matrix[:, :width])
    ids = vectors.ids[vectors.ordinary]
    batch_size = max(1, ACCUMULATORS // max(len(ids), 1))
    for start in range(0, len(queries.ordinary) if len(ids) else 0, batch_size):
        for offset, hits, scores in index.best(
            queries.matrix[start : start + batch_size, :width], k
        ):
            yield np.stack(
                np.broadcast_arrays(
                    queries.ids[queries.ordinary[start + offset]], ids[hits], scores, 0
                )
            )
    # Score bounds do not hold for oversized vectors, so every pair that involves one is scored by brute force.
    for query_indices, vector_indices in (
        (queries.ordinary, vectors.outsize),
        (queries.outsize, range(len(vectors.ids))),
    ):
        for query in query_indices if len(vector_indices) else ():
            query_vector = queries.unbounded[query]
            scores = {
                i: sum(map(math.prod, zip(query_vector, vectors.unbounded[i])))
                for i in vector_indices
            }
            for hit in heapq.nlargest(k, scores, scores.get):
                overflow = (scores[hit] >= 2**63) - (scores[hit] < -(2**63))
                yield np.vstack(
                    [
                        queries.ids[query],
                        vectors.ids[hit],
                        0 if overflow else scores[hit],
                        overflow,
                    ]
                )
