"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


class ValueGroups:
    """Sort-based group-by over an array, with its distinct keys in ascending order."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        sorted_keys = keys[self.order]
        self.heads = np.flatnonzero(run_start_mask(sorted_keys))
        self.keys = sorted_keys[self.heads]
        self.sizes = np.diff(self.heads, append=len(keys))

    def reduce(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-element values into one value per group."""
        return reducer.reduceat(values[self.order], self.heads)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast per-group values back to the elements, in their original order."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = np.repeat(values, self.sizes)
        return result


def chunk_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``n_bytes`` without splitting any text. Always yields at least one chunk."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = [0, *(np.flatnonzero(np.diff(ends // n_bytes)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts.slice(start, end - start)


def flatten(
    texts: pa.Array | pa.ChunkedArray, prefix: bytes
) -> tuple[bytes, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each preceded by ``prefix``, and their offsets. Nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    prefix = pa.scalar(prefix, pa.large_binary())
    empty = pa.scalar(b"", pa.large_binary())
    prefixed = pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()).fill_null(empty), empty
    )
    offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    return (
        prefixed.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def lists(group_ids: np.ndarray, values: pa.Array, n_groups: int) -> pa.ListArray:
    """Build one list per group. ``values`` must be sorted by group ID."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


def structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def release_memory[T](result: T) -> T:
    """Release unused memory pool allocations to the OS and return ``result`` unchanged.

    Spark reuses Python workers across tasks, so their allocators would otherwise stay at peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return result
