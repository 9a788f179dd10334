"""Iterative passes over training rows, shared by all models being fitted.

Folds, penalties and trials multiply the number of fits, but not the number of Spark jobs: a pass maps cached blocks of
rows to a few arrays of partial sums per fit, reduces them across the cluster, and returns only each fit's update to the
driver. Blocks are cached in an RDD because a fit makes hundreds of passes and keeps per-row state: they stay in the
format that the sums are computed from, and no pass incurs query planning or row conversion.
"""

import gc
import math
import pickle
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from operator import iadd
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, explode, lit, pmod

from tabwright.functions.packing import serialize_compressed, unpacked
from tabwright.runtime import get_shared_dir

# Approximate row limit per block. Blocks are smaller if their features and per-fit state would exceed VALUES_PER_BLOCK.
BLOCK_ROWS = 100_000
VALUES_PER_BLOCK = 16_000_000
# Rows are stored and shuffled in packed batches, with this many batches per block.
BATCHES_PER_BLOCK = 10
# A block's partial sums can be as large as the block itself. Once every core has work, each task therefore processes
# several blocks, up to about this many values in total, and combines their sums before the shuffle.
VALUES_PER_TASK = 128_000_000
# Minimum number of blocks per task when there are enough fits to keep all cores busy.
MIN_BLOCKS_PER_TASK = 5
# Maximum number of partial sums per fit that one task merges in the tree aggregation.
FAN_IN = 32
STORES_PER_CHECKPOINT = 10
# Blocks already reach the JVM as bytes. Serialising them again would force a copy on every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# The C allocator retains freed memory up to twice the size of its largest freed allocation, if that is under 32 MB.
_SCRATCH_BYTES = 30_000_000

_BATCH_SCHEMA = """key long, n_rows long, n_watched long, total double, low double, high double,
    keys binary, labels binary, watched binary, values array<binary>"""

PartialSums = Sequence[np.ndarray]


def pack_into_batches(rows: DataFrame) -> DataFrame:
    """Pack ``TrainingMatrix`` rows into batches of thousands per Spark row, which are cheap to store, scan and shuffle.

    ``values`` has one packed array per feature. ``total``, ``low`` and ``high`` are the sum, minimum and maximum of the
    labels. The batch ``key`` increments from the partition id, so that batches are distributed round-robin.
    """
    max_rows = BLOCK_ROWS // BATCHES_PER_BLOCK
    max_values = VALUES_PER_BLOCK // BATCHES_PER_BLOCK

    def pack_batch(key: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, labels, is_validation = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("key", "label", "watched")
        )
        features = batch["values"].flatten().to_numpy().reshape(len(batch), -1).T
        fields = {"key": key, "n_rows": len(batch), "n_watched": is_validation.sum()}
        fields |= {"total": labels.sum(), "low": labels.min(), "high": labels.max()}
        fields |= {
            "keys": serialize_compressed(keys.view(np.uint64)),
            "labels": serialize_compressed(labels),
            "watched": serialize_compressed(is_validation),
        }
        return pa.RecordBatch.from_pylist(
            [
                fields
                | {
                    "values": [
                        serialize_compressed(feature.copy()) for feature in features
                    ]
                }
            ]
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = count(TaskContext.get().partitionId())
        for batch in filter(len, batches):
            size = max(1, min(max_rows, max_values // len(batch["values"][0])))
            for start in range(0, len(batch), size):
                yield pack_batch(next(keys), batch.slice(start, size))

    return rows.mapInArrow(pack_partition, _BATCH_SCHEMA)


@dataclass(frozen=True, eq=False)
class TrainingMatrix:
    """Training data for one or more fits.

    ``rows`` has a random ``key``, the ``label``, the validation flag ``watched``, and an array of ``width`` feature
    ``values``. ``to_block`` converts these four columns, as arrays, into the block format that the passes read.
    ``n_rows`` includes the validation rows. Rows may be pre-packed with ``pack_into_batches``, provided that this is
    done for all matrices in a pass.
    """

    rows: DataFrame
    n_rows: int
    width: int
    to_block: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Any]


class SharedPasses:
    """Training rows for many fits, cached in bounded-size blocks. Fit ``i`` reads ``matrices[i]``, which may be shared.

    Use it as a context manager to unpersist the cached rows. Lost blocks are recomputed from the last checkpoint.
    ``costs`` gives each fit's relative cost per value, if they differ. It is only used for load balancing.
    """

    def __init__(
        self, matrices: Sequence[TrainingMatrix], costs: Sequence[float] | None = None
    ):
        spark = matrices[0].rows.sparkSession
        get_shared_dir(spark)
        self._context = spark.sparkContext
        fits_by_matrix = {
            matrix: [
                fit_id
                for fit_id, fit_matrix in enumerate(matrices)
                if fit_matrix is matrix
            ]
            for matrix in matrices
        }
        n_rows = max(matrix.n_rows for matrix in fits_by_matrix)
        n_cores = self._context.defaultParallelism
        n_values = max(
            matrix.n_rows * (matrix.width + len(fit_ids))
            for matrix, fit_ids in fits_by_matrix.items()
        )
        self.n_blocks = math.ceil(max(n_rows / BLOCK_ROWS, n_values / VALUES_PER_BLOCK))
        parallelism = min(
            n_cores, max(n_cores // len(matrices), self.n_blocks // MIN_BLOCKS_PER_TASK)
        )
        self.n_tasks = min(
            self.n_blocks, max(2, parallelism, math.ceil(n_values / VALUES_PER_TASK))
        )
        # If there are too few tasks to keep the cluster busy, split a matrix's fits into groups, each with its own copy.
        n_groups = max(1, n_cores // (self.n_tasks * len(fits_by_matrix)))
        groups = _teams(fits_by_matrix, n_groups, costs or [1] * len(matrices))
        self._teams = [fit_ids for _, fit_ids in groups]
        self._blocks = _distribute_blocks(groups, self.n_tasks, self.n_blocks).persist(
            _STORAGE_LEVEL
        )
        self._in_lineage: list[Broadcast] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()
        self._forget_lineage()

    def run[M, R](
        self,
        messages: Mapping[int, M],
        summarise: Callable[[Any, Any, M], PartialSums],
        finalise: Callable[[PartialSums, M], R],
    ) -> dict[int, R]:
        """Run one Spark job: for each fit with a message, ``summarise`` every block and ``finalise`` the total.

        ``summarise`` receives the block, the fit's stored state for that block (initially None) and the message. It
        must return newly allocated arrays, because they are accumulated in place.
        """
        broadcast = self._send(messages)
        is_single_block = self.n_blocks == 1

        def compute_partial_sums(
            blocks: Iterator[tuple],
        ) -> Iterator[tuple[tuple[int, int], PartialSums]]:
            # Workers run garbage collection after every task, which takes longer than a small pass unless the
            # objects of the imported libraries are frozen.
            if not gc.get_freeze_count():
                gc.freeze()
            # Allocating and freeing this buffer lets each block's temporary arrays reuse pages without asking the OS.
            np.empty(_SCRATCH_BYTES, np.uint8)
            fit_messages = pickle.loads(broadcast.value)
            totals = {}
            for part_id, block, states in blocks:
                for fit_id in states.keys() & fit_messages:
                    sums = summarise(block, states[fit_id], fit_messages[fit_id])
                    if is_single_block:
                        yield (fit_id, part_id), sums
                    else:
                        acc = totals.get((fit_id, part_id))
                        totals[fit_id, part_id] = (
                            list(map(iadd, acc, sums)) if acc else sums
                        )
            yield from totals.items()

        def finalise_partition(
            totals: Iterator[tuple[tuple[int, int], PartialSums]],
        ) -> Iterator[tuple[int, R]]:
            fit_messages = pickle.loads(broadcast.value)
            return (
                (fit_id, finalise(sums, fit_messages[fit_id]))
                for (fit_id, _), sums in totals
            )

        sums, n_parts = self._blocks.mapPartitions(compute_partial_sums), self.n_tasks
        active_partitions = [
            partition_id
            for partition_id, fit_ids in enumerate(self._teams)
            if messages.keys() & fit_ids
        ]
        while n_parts > 1:
            n_parts = math.ceil(n_parts / FAN_IN)
            active_partitions = None
            sums = _merge_partial_sums(
                sums,
                n_parts,
                min(n_parts * len(messages), self._context.defaultParallelism),
            )
        try:
            return dict(
                self._context.runJob(sums, finalise_partition, active_partitions)
            )
        finally:
            broadcast.destroy()

    def leaves_cores_idle(self, fit_ids: Collection[int]) -> bool:
        """Return whether so few fits remain that repartitioning their rows would keep twice as many cores busy."""
        n_busy = self.n_tasks * sum(
            not set(group).isdisjoint(fit_ids) for group in self._teams
        )
        n_usable = min(self._context.defaultParallelism, self.n_blocks * len(fit_ids))
        return (
            self.n_blocks > 1
            and 2 * len(fit_ids) <= sum(map(len, self._teams))
            and 2 * n_busy <= n_usable
        )

    def store[M](
        self, messages: Mapping[int, M], update: Callable[[Any, Any, M], Any]
    ) -> None:
        """Replace each fit's state in every block with the result of ``update``.

        Fits without a message are dropped, along with any blocks that no remaining fit reads.
        """
        broadcast = self._send(messages)

        def update_states(entry: tuple) -> tuple:
            (part_id, block, states), fit_messages = entry, pickle.loads(
                broadcast.value
            )
            return (
                part_id,
                block,
                {
                    fit_id: update(block, states[fit_id], fit_messages[fit_id])
                    for fit_id in states.keys() & fit_messages
                },
            )

        active_blocks = self._blocks.map(update_states).filter(lambda entry: entry[2])
        previous_blocks, self._blocks = self._blocks, active_blocks.persist(
            _STORAGE_LEVEL
        )
        self._in_lineage.append(broadcast)
        if len(self._in_lineage) == STORES_PER_CHECKPOINT:
            self._blocks.checkpoint()
        self._blocks.count()
        previous_blocks.unpersist()
        if self._blocks.isCheckpointed():
            self._forget_lineage()

    def _send(self, messages: Mapping[int, Any]) -> Broadcast:
        return self._context.broadcast(cloudpickle.dumps(dict(messages)))

    def _forget_lineage(self) -> None:
        while self._in_lineage:
            self._in_lineage.pop().unpersist()


def _teams(
    fits_by_matrix: Mapping[TrainingMatrix, list[int]],
    n_groups: int,
    costs: Sequence[float],
) -> list[tuple[TrainingMatrix, list[int]]]:
    """Split each matrix's fits into groups of similar cost, costliest first because a pass waits for its last task."""

    def total_cost(fit_ids: list[int]) -> float:
        return sum(costs[fit_id] for fit_id in fit_ids)

    groups = []
    for matrix, fit_ids in fits_by_matrix.items():
        matrix_groups = [[] for _ in fit_ids[:n_groups]]
        for fit_id in sorted(fit_ids, key=lambda fit_id: -costs[fit_id]):
            min(matrix_groups, key=total_cost).append(fit_id)
        groups += [(matrix, group) for group in matrix_groups]
    return sorted(groups, key=lambda group: -group[0].width * total_cost(group[1]))


def _distribute_blocks(
    groups: Sequence[tuple[TrainingMatrix, list[int]]], n_tasks: int, n_blocks: int
) -> RDD:
    """Build an RDD of blocks with ``n_tasks`` partitions per group of fits.

    Each entry holds the partition's index within its group, the block, and an initial state of None for each fit.
    """
    n_blocks = n_tasks * math.ceil(n_blocks / n_tasks)
    block_specs = [
        (matrix.to_block, fit_ids, math.ceil(matrix.n_rows / n_blocks))
        for matrix, fit_ids in groups
    ]

    def assign_partitions(matrix: TrainingMatrix) -> DataFrame:
        partition_offsets = [
            group_id * n_tasks
            for group_id, (group_matrix, _) in enumerate(groups)
            if group_matrix is matrix
        ]
        replicated = matrix.rows.withColumn("task", explode(lit(partition_offsets)))
        return replicated.withColumn(
            "task", col("task") + pmod("key", lit(n_tasks)).cast("int")
        )

    def build_blocks(partition_id: int, batches: Iterator[Row]) -> Iterator[tuple]:
        group_id, part_id = divmod(partition_id, n_tasks)
        (to_block, fit_ids, block_rows), buffer, n_buffered = (
            block_specs[group_id],
            [],
            0,
        )

        def flush_block(n_rows: int) -> tuple:
            arrays = [np.concatenate(chunks) for chunks in zip(*buffer, strict=True)]
            buffer[:] = [[array[n_rows:].copy() for array in arrays]]
            return (
                part_id,
                to_block(*[array[:n_rows] for array in arrays]),
                dict.fromkeys(fit_ids),
            )

        for batch in batches:
            values = np.array(list(map(unpacked, batch["values"]))).T
            buffer.append(
                [
                    *(unpacked(batch[name]) for name in ("keys", "labels", "watched")),
                    values,
                ]
            )
            n_buffered += len(values)
            # Partitions are slightly uneven, so the last block absorbs a few extra rows to avoid a tiny trailing block.
            while n_buffered > 1.1 * block_rows:
                yield flush_block(block_rows)
                n_buffered -= block_rows
        if n_buffered:
            yield flush_block(n_buffered)
        # The worker is reused after this task and would otherwise retain its peak memory throughout all passes.
        pa.default_memory_pool().release_unused()

    rows = reduce(
        DataFrame.unionByName, map(assign_partitions, dict(groups))
    ).repartitionById(len(groups) * n_tasks, "task")
    return (
        rows if "keys" in rows.columns else pack_into_batches(rows)
    ).rdd.mapPartitionsWithIndex(build_blocks)


def _merge_partial_sums(sums: RDD, n_parts: int, n_tasks: int) -> RDD:
    """Reduce each fit's partial sums to ``n_parts`` parts, keyed by fit and part."""
    return sums.map(
        lambda entry: ((entry[0][0], entry[0][1] % n_parts), entry[1])
    ).reduceByKey(
        lambda left, right: list(map(np.add, left, right)),
        n_tasks,
        lambda key: key[0] * n_parts + key[1],
    )
