"""Discretisation of numeric columns into equal-frequency, equal-width or k-means bins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tabwright.features.base import FeatureTransformer, MergeableEstimator
from tabwright.features.cleaning import compute_mean_and_stddev
from tabwright.features.folds import SharedFoldRows
from tabwright.functions.columns import column, unpivot_columns, require_choice
from tabwright.functions.numeric import bin_index, finite
from tabwright.operators.distributions import value_ranges
from tabwright.operators.quantiles import ValueHistogram, quantiles
from tabwright.runtime import create_local_df

KMEANS_MAX_ITER = 300
# K-means converges when the sum of squared centroid shifts is at most this fraction of the column's variance.
KMEANS_TOLERANCE = 1e-4


@dataclass(eq=False)
class BinModel(FeatureTransformer):
    """Adds the zero-based bin index as ``{column}_binned``.

    ``edges`` includes the outer edges. A value equal to an inner edge is assigned to the upper bin.
    """

    edges: Mapping[str, Sequence[float]]
    centres: Mapping[str, Sequence[float]] = field(default_factory=dict)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                f"{name}_binned": bin_index(finite(name), self.edges[name][1:-1])
                for name in self.usable(df, self.edges)
            }
        )

    def summary(self, binned_df: DataFrame) -> DataFrame:
        """Return one row per bin with its edges, k-means ``centre`` (if any) and row count ``n`` in ``binned_df``."""
        bins = [
            (
                name,
                index,
                self.centres[name][index] if name in self.centres else None,
                *bounds,
            )
            for name, edges in self.edges.items()
            for index, bounds in enumerate(pairwise(edges))
        ]
        bins = create_local_df(
            binned_df.sparkSession,
            bins,
            "column_name string, bin int, centre double, lower_edge double, upper_edge double",
        )
        unpivoted_df = unpivot_columns(
            binned_df,
            {name: column(f"{name}_binned") for name in self.edges},
            value="bin",
        )
        counts_df = unpivoted_df.groupBy("column_name", "bin").agg(
            F.count("*").alias("n")
        )
        return bins.join(broadcast(counts_df), ["column_name", "bin"], "left").fillna(
            0, ["n"]
        )


@dataclass(eq=False)
class Binner(MergeableEstimator):
    """Fit bin edges with the quantile, uniform or kmeans ``strategy``. A constant column gets a single bin, 0.

    A quantile edge within ``min_width`` of the previous edge is dropped, so ties can produce fewer than ``n_bins``.
    """

    names: Sequence[str]
    n_bins: int = 5
    strategy: str = "quantile"
    min_width: float = 1e-8

    def __post_init__(self):
        super().__post_init__()
        require_choice(
            "binning strategy", self.strategy, ("quantile", "uniform", "kmeans")
        )
        if self.n_bins < 2:
            raise ValueError("at least two bins are needed")

    def inputs(self, df: DataFrame) -> list[str]:
        return self.usable(df, self.names)

    def learn(self, df: DataFrame) -> BinModel:
        columns, centres = self.inputs(df), {}
        if self.strategy == "quantile" or not columns:
            levels = [Fraction(index, self.n_bins) for index in range(self.n_bins + 1)]
            edges = {
                name: self._merged(values)
                for name, values in quantiles(
                    df, dict.fromkeys(columns, levels)
                ).items()
            }
        elif self.strategy == "uniform":
            edges = {
                name: self._evenly_spaced(*bounds)
                for name, bounds in value_ranges(df, columns).items()
            }
        else:
            edges, centres = _fit_kmeans_1d(df, columns, self.n_bins)
        return BinModel({name: edges.get(name, []) for name in columns}, centres)

    def learn_folds(self, fold_data: SharedFoldRows) -> dict[int, BinModel]:
        columns = self.inputs(fold_data.frame)
        wide_df, aliases = fold_data.side_by_side(columns)
        combined_model = replace(self, names=wide_df.columns).learn(wide_df)

        def select_fold(
            fold: int, values_by_alias: Mapping[str, Sequence[float]]
        ) -> dict[str, Sequence[float]]:
            return {
                name: values_by_alias[aliases[fold, name]]
                for name in columns
                if aliases[fold, name] in values_by_alias
            }

        return {
            fold: BinModel(
                select_fold(fold, combined_model.edges),
                select_fold(fold, combined_model.centres),
            )
            for fold in fold_data.folds
        }

    def _merged(self, edges: Sequence[float]) -> list[float]:
        distinct_edges = [
            edge
            for previous, edge in pairwise(edges)
            if edge - previous > self.min_width
        ]
        return [edges[0], *distinct_edges[:-1], edges[-1]]

    def _evenly_spaced(self, low: float, high: float) -> list[float]:
        return [
            *(
                low + index * ((high - low) / self.n_bins)
                for index in range(self.n_bins if low < high else 1)
            ),
            high,
        ]


def _fit_kmeans_1d(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> tuple[dict[str, list[float]], dict[str, list[float]]]:
    """Fit exact one-dimensional k-means in a few scans rather than one scan per iteration.

    An iteration needs only the count and sum between adjacent edges, which a histogram provides unless an edge
    falls inside one of its cells. Lloyd's algorithm runs locally on the histogram, and cells that straddle an edge
    are split with another scan. The result is exact once a run has no such cells.
    """
    stddevs = {
        name: stddev
        for name, (_, stddev) in compute_mean_and_stddev(df, columns).items()
    }
    if not stddevs:
        return {}, {}
    histogram = ValueHistogram(df, [finite(name) for name in stddevs])
    while True:
        edges, centres, cells_to_split = {}, {}, []
        for column_index, (name, stddev) in enumerate(stddevs.items()):
            cells = histogram.cells(column_index)
            column_centres, needs_split = _run_lloyd(
                cells, n_bins, KMEANS_TOLERANCE * stddev * stddev
            )
            centres[name] = column_centres.tolist()
            edges[name] = [
                float(cells["low"].min()),
                *_midpoints(column_centres).tolist(),
                float(cells["high"].max()),
            ]
            cells_to_split.append(cells[needs_split])
        if (cells_to_split := pd.concat(cells_to_split)).empty:
            return edges, centres
        histogram.split(cells_to_split)


def _midpoints(centres: np.ndarray) -> np.ndarray:
    return (centres[:-1] + centres[1:]) / 2


def _run_lloyd(
    cells: pd.DataFrame, n_bins: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final centroids and a mask of the histogram cells that straddled an edge in any iteration.

    A cell that straddles an edge is assigned to the cluster containing its minimum value.
    """
    low, high, count, total = (
        cells[name].to_numpy() for name in ("low", "high", "n", "total")
    )
    needs_split = np.zeros(len(cells), dtype=bool)
    if low[0] == high[-1]:
        return low[:1], needs_split
    centres = low[0] + (np.arange(n_bins) + 0.5) * ((high[-1] - low[0]) / n_bins)
    for _ in range(KMEANS_MAX_ITER):
        edges = _midpoints(centres)
        starts = np.searchsorted(low, edges)
        needs_split[starts[(starts > 0) & (high[starts - 1] >= edges)] - 1] = True
        new_centres = np.array(
            [
                (
                    total[start:end].sum() / count[start:end].sum()
                    if start < end
                    else centre
                )
                for centre, (start, end) in zip(
                    centres, pairwise([0, *starts, len(cells)]), strict=True
                )
            ]
        )
        shift, centres = np.square(new_centres - centres).sum(), new_centres
        if shift <= tolerance:
            break
    return centres, needs_split
