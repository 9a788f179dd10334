"""An adaptive histogram that refines its cells (bins) on demand to compute exact order statistics without sorting."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, posexplode

from tabwright.functions.packing import unpacked

# The initial scan uses this many log-scale cells per power of two, within the exponent range below.
# This keeps each column under 200,000 cells regardless of the data.
CELLS_PER_OCTAVE = 1024
SMALLEST_OCTAVE, LARGEST_OCTAVE = -32, 64
# Number of finer cells per refinement scan, divided among the cells being split.
SPLIT_BUDGET = 1 << 18
# Number of values a task buffers before aggregating them.
TALLIED_VALUES = 4_000_000
# Logarithm rounding differs between libraries, so tasks let Spark bin any value this close to a cell boundary.
_BOUNDARY_TOLERANCE = 1e-6

_OCTAVE_SQL = (
    f"least(greatest(log2(abs(double(value))), {SMALLEST_OCTAVE}), {LARGEST_OCTAVE})"
)
_COARSE_CELL_SQL = f"floor(signum(value) * ({_OCTAVE_SQL} + {1 - SMALLEST_OCTAVE}) * {CELLS_PER_OCTAVE})"
_CELL_AGGREGATES = (
    "min(value) AS low",
    "max(value) AS high",
    "sum(n) AS n",
    "sum(double(value) * n) AS total",
)


class ValueHistogram:
    """A histogram over the non-null values of several expressions, with cells that further scans can split.

    Each cell stores its minimum ``low``, maximum ``high``, count ``n`` and sum ``total``. The number of
    cells does not depend on the number of rows. The expressions must all have the same type.
    """

    def __init__(self, df: DataFrame, values: Sequence[Column]):
        self._df = df
        self._expressions = values
        self._n_slots = len(values)
        self._cells = _sort_cells(_count_cells(self._scan(None)))

    def _scan(self, ranges: pd.DataFrame | None) -> DataFrame:
        return (
            self._values(ranges)
            .where("value IS NOT NULL")
            .selectExpr("*", f"{_COARSE_CELL_SQL} AS coarse")
        )

    def _values(self, ranges: pd.DataFrame | None) -> DataFrame:
        """Return ``(slot, value, n)`` rows with weight ``n``. Values outside ``ranges``, if given, may be omitted."""
        values = posexplode(F.array(*self._expressions)).alias("slot", "value")
        return self._df.select(values, lit(1).alias("n"))

    def cells(self, slot: int) -> pd.DataFrame:
        """Return the cells of the expression at index ``slot``, in ascending order."""
        return self._cells[self._cells["slot"] == slot]

    def counts(self) -> list[int]:
        return [int(self.cells(slot)["n"].sum()) for slot in range(self._n_slots)]

    def split(self, cells: pd.DataFrame) -> None:
        """Replace the given cells with finer ones. Each must contain more than one distinct value."""
        cell_ids = cells.index.unique()
        ranges = self._cells.loc[cell_ids, ["slot", "coarse", "low", "high"]].rename(
            columns={"low": "start", "high": "end"}
        )
        values = self._scan(ranges)
        ranges = values.sparkSession.createDataFrame(
            pa.Table.from_pandas(ranges, preserve_index=False)
        )
        in_range_df = values.join(broadcast(ranges), ["slot", "coarse"]).where(
            "value BETWEEN start AND end"
        )
        subcell_index = expr(
            f"floor((value - start) / (end - start) * {max(2, SPLIT_BUDGET // len(cell_ids))})"
        )
        self._cells = _sort_cells(
            pd.concat(
                [
                    self._cells.drop(cell_ids),
                    _count_cells(in_range_df, "start", subcell_index),
                ]
            )
        )

    def values_at(self, ranks: Sequence[Sequence[int]]) -> list[list]:
        """Return each expression's values at the given 0-based positions in sorted order."""
        while True:
            target_cells = []
            for slot, slot_ranks in enumerate(ranks):
                cells = self.cells(slot)
                target_cells.append(
                    cells.iloc[
                        np.searchsorted(cells["n"].cumsum(), slot_ranks, side="right")
                    ]
                )
            cells_to_split = pd.concat(target_cells).query("low < high")
            if cells_to_split.empty:
                return [cells["low"].tolist() for cells in target_cells]
            self.split(cells_to_split)


class TalliedHistogram(ValueHistogram):
    """A ``ValueHistogram`` for many double expressions with repeated values, such as indicators and category codes.

    Tasks pre-aggregate value counts, so a cell is looked up at most once per distinct value. The initial scan
    compresses a cell with many values to three weighted values, and later scans emit only values in cells being split.
    Binary expressions are read as one packed array of doubles per row.
    """

    def _values(self, ranges: pd.DataFrame | None) -> DataFrame:
        max_buffered, slots, bounds = TALLIED_VALUES, range(self._n_slots), None
        if ranges is not None:
            bounds = {
                int(slot): np.sort(group[["start", "end"]].to_numpy().T)
                for slot, group in ranges.groupby("slot")
            }
            slots = list(bounds)

        def compress_values(
            values: np.ndarray, counts: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Compress sorted values by replacing those between each cell's min and max with their weighted mean."""
            octaves = np.log2(
                np.clip(np.abs(values), 2.0**SMALLEST_OCTAVE, 2.0**LARGEST_OCTAVE)
            )
            positions = (
                np.sign(values) * (octaves + 1 - SMALLEST_OCTAVE) * CELLS_PER_OCTAVE
            )
            is_inner = np.zeros(len(values), bool)
            is_inner[1:-1] = np.floor(positions[:-2] - _BOUNDARY_TOLERANCE) == np.floor(
                positions[2:] + _BOUNDARY_TOLERANCE
            )
            if not is_inner.any():
                return values, counts
            starts = np.flatnonzero(~(is_inner & np.roll(is_inner, 1)))
            n, totals = (
                np.add.reduceat(array, starts)
                for array in (counts, np.where(is_inner, values, 0) * counts)
            )
            means = np.clip(
                totals / n, values[starts], np.maximum.reduceat(values, starts)
            )
            return np.where(is_inner[starts], means, values[starts]), n

        def aggregate_buffer(
            buffer: Sequence[Sequence[np.ndarray]],
        ) -> Iterator[pa.RecordBatch]:
            for slot, *chunks in zip(slots, *buffer, strict=True):
                values, counts = np.unique(np.concatenate(chunks), return_counts=True)
                if bounds is None:
                    values, counts = compress_values(values, counts)
                else:
                    starts, ends = bounds[slot]
                    in_range = starts.searchsorted(values, "right") > ends.searchsorted(
                        values
                    )
                    values = values[in_range]
                    counts = counts[in_range]
                yield pa.record_batch(
                    {
                        "slot": np.full(len(values), slot, np.int32),
                        "value": values,
                        "n": counts,
                    }
                )

        def decode_batch(batch: pa.RecordBatch) -> Iterable[list[np.ndarray]]:
            if is_packed:
                return (
                    [unpacked(col[row].as_py()) for col in batch.columns]
                    for row in range(len(batch))
                )
            return [[col.drop_null().to_numpy() for col in batch.columns]]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, n_buffered = [], 0
            for arrays in chain.from_iterable(map(decode_batch, batches)):
                buffer.append(arrays)
                if (n_buffered := n_buffered + sum(map(len, arrays))) >= max_buffered:
                    yield from aggregate_buffer(buffer)
                    buffer, n_buffered = [], 0
            if buffer:
                yield from aggregate_buffer(buffer)

        input_df = self._df.select(
            *[self._expressions[slot].alias(f"slot_{slot}") for slot in slots]
        )
        is_packed = all(dtype == "binary" for _, dtype in input_df.dtypes)
        input_df = (
            input_df
            if is_packed
            else input_df.selectExpr(
                *[f"double({name}) AS {name}" for name in input_df.columns]
            )
        )
        return input_df.mapInArrow(
            aggregate_partition, "slot int, value double, n long"
        )


def _count_cells(values: DataFrame, *finer_keys: Column | str) -> pd.DataFrame:
    cells = values.groupBy("slot", "coarse", *finer_keys).agg(
        *map(expr, _CELL_AGGREGATES)
    )
    return (
        cells.toArrow()
        .select(["slot", "coarse", "low", "high", "n", "total"])
        .to_pandas()
    )


def _sort_cells(cells: pd.DataFrame) -> pd.DataFrame:
    return cells.sort_values(["slot", "low"], ignore_index=True)
