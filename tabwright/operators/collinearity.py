"""Correlation and multicollinearity statistics for many features, computed in a single scan of the complete rows."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tabwright.functions.columns import feature_name, quoted
from tabwright.functions.moments import CoMoments
from tabwright.operators.correlation import TIE_DECIMALS
from tabwright.runtime import create_local_df

MODERATE_VIF = 5.0
HIGH_VIF = 10.0
COLLINEAR_VIF = 1e9
STATUS_KEPT = "kept"
# A correlation matrix eigenvalue below RANK_TOLERANCE times the largest indicates an exact linear dependency.
# If a feature's squared loadings on those eigenvectors sum to less than DEPENDENCY_TOLERANCE, they are rounding error.
RANK_TOLERANCE = 1e-13
DEPENDENCY_TOLERANCE = 1e-12
# Partial aggregates are merged to at most this many groups, and this many values in total, before they are collected.
MERGE_GROUPS = 64
MAX_COLLECTED_VALUES = 8_000_000


def _compute_co_moments(
    df: DataFrame, cols: Sequence[str], widths: Sequence[int]
) -> list[CoMoments]:
    """Compute co-moments of the first ``width`` columns for each width. Tasks emit only their summed matrix products."""
    n_groups = min(
        MERGE_GROUPS, MAX_COLLECTED_VALUES // max(1, sum(width**2 for width in widths))
    )
    if not n_groups:
        raise ValueError(
            f"{len(cols)} features are too many to compare each with every other"
        )

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[CoMoments]]:
        for batch in batches:
            rows = batch.to_tensor(null_to_nan=True).to_numpy()
            yield [CoMoments.of(rows[:, :width]) for width in widths]

    def unpack_summaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[CoMoments]]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                yield [
                    CoMoments.unpack(packed.values.to_numpy(), width)
                    for packed, width in zip(row, widths, strict=True)
                ]

    def merge_summaries(summaries: Iterator[list[CoMoments]]) -> list[CoMoments]:
        empty = [CoMoments.of(np.empty((0, width))) for width in widths]
        return reduce(
            lambda acc, summary: list(map(CoMoments.merge, acc, summary)),
            summaries,
            empty,
        )

    def merge_and_pack(
        summaries: Iterator[list[CoMoments]],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                f"moments_{index}": [total.pack()]
                for index, total in enumerate(merge_summaries(summaries))
            }
        )

    schema = ", ".join(f"moments_{index} array<double>" for index in range(len(widths)))
    summaries_df = (
        df.selectExpr(
            *[
                f"double({quoted(name)}) AS value_{index}"
                for index, name in enumerate(cols)
            ]
        )
        .mapInArrow(lambda batches: merge_and_pack(summarise_batches(batches)), schema)
        .repartition(spark_partition_id() % n_groups)
        .mapInArrow(lambda batches: merge_and_pack(unpack_summaries(batches)), schema)
    )
    return merge_summaries(unpack_summaries(summaries_df.toArrow().to_batches()))


def _cosine_similarities(gram_matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(gram_matrix.diagonal())
    with np.errstate(invalid="ignore", divide="ignore"):
        return (gram_matrix / np.outer(norms, norms)).clip(-1, 1)


@dataclass(frozen=True)
class FeatureMoments:
    """Feature co-moments over the rows where all features are finite. Size depends only on the number of features."""

    spark: SparkSession
    features: list[str]
    moments: CoMoments

    @classmethod
    def of(cls, df: DataFrame, feature_cols: Sequence[str]) -> Self:
        return cls._of_leading(df, feature_cols, [len(feature_cols)])[0]

    @classmethod
    def without_and_with(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> list[Self]:
        """Compute in one scan the moments of the features alone, and of the features plus label on labelled rows."""
        return cls._of_leading(
            df, [*feature_cols, label_col], [len(feature_cols), len(feature_cols) + 1]
        )

    @classmethod
    def _of_leading(
        cls, df: DataFrame, cols: Sequence[str], widths: Sequence[int]
    ) -> list[Self]:
        features = [feature_name(df.schema[name]) for name in cols]
        co_moments = _compute_co_moments(df, cols, widths)
        return [
            cls(df.sparkSession, features[:width], moments)
            for width, moments in zip(widths, co_moments, strict=True)
        ]

    def matrix(self) -> DataFrame:
        """Return the full matrix as ``feature_1``, ``feature_2`` and ``correlation`` (null for a constant feature)."""
        cells = [
            (feature_1, feature_2, None if math.isnan(value) else value)
            for feature_1, row in zip(
                self.features,
                _cosine_similarities(self.moments.products).tolist(),
                strict=True,
            )
            for feature_2, value in zip(self.features, row, strict=True)
        ]
        return create_local_df(
            self.spark, cells, "feature_1 string, feature_2 string, correlation double"
        )

    def correlations_with(self, target: str) -> list[float | None]:
        """Return each feature's correlation with the ``target`` feature, or None where it is undefined."""
        correlations = _cosine_similarities(self.moments.products)[
            self.features.index(target)
        ].tolist()
        return [None if math.isnan(value) else value for value in correlations]

    def most_correlated(self, target: str, k: int = 30) -> DataFrame:
        """Return the top ``k`` other features by absolute ``correlation`` with ``target``, breaking ties by name."""
        candidates = [
            (feature, value)
            for feature, value in zip(
                self.features, self.correlations_with(target), strict=True
            )
            if feature != target and value is not None
        ]
        top_k = sorted(
            candidates,
            key=lambda entry: (-round(abs(entry[1]), TIE_DECIMALS), entry[0]),
        )[:k]
        rows = [
            (feature, rank, value) for rank, (feature, value) in enumerate(top_k, 1)
        ]
        return create_local_df(
            self.spark, rows, "feature string, place int, correlation double"
        )

    def variance_inflation(self, intercept: bool = True) -> DataFrame:
        """Return each feature's ``vif``, 1 / (1 - R^2) of its least-squares fit on the others, and its ``level``.

        An exactly collinear feature has a null ``vif`` and level ``high``. A constant feature is ``not_computable``.
        """
        n, means, products = self.moments
        similarity = _cosine_similarities(
            products if intercept else products + n * np.outer(means, means)
        )
        valid_indices = np.flatnonzero(np.isfinite(similarity.diagonal()))
        vifs = dict(
            zip(
                valid_indices.tolist(),
                _variance_inflation_factors(
                    similarity[np.ix_(valid_indices, valid_indices)]
                ),
                strict=True,
            )
        )
        rows = [
            (feature, n, *_classify_vif(vifs.get(index)))
            for index, feature in enumerate(self.features)
        ]
        return create_local_df(
            self.spark, rows, "feature string, n bigint, vif double, level string"
        )

    def prune(
        self, feature_indices: Sequence[int], max_correlation: float, max_vif: float
    ) -> list[tuple[str, float | None]]:
        """Greedily select features in the given order. Return each one's status and, if it is kept, its final VIF.

        The status is ``constant``, ``correlated`` (absolute correlation of at least ``max_correlation`` with a kept
        feature), ``inflated`` (adding it would bring some VIF in the selection to ``max_vif`` or above) or ``kept``.
        """
        corr_matrix = _cosine_similarities(self.moments.products)
        selected = []
        inverse = np.empty((0, 0))
        statuses = []
        for index in feature_indices:
            # Regress on the selected features to extend their inverse correlation matrix, whose diagonal holds the VIFs.
            correlations = corr_matrix[selected, index]
            residual_coefs = np.append(-inverse @ correlations, 1)
            residual_variance = max(
                1 + correlations @ residual_coefs[:-1], 1 / (2 * COLLINEAR_VIF)
            )
            extended_inverse = (
                np.pad(inverse, (0, 1))
                + np.outer(residual_coefs, residual_coefs) / residual_variance
            )
            if np.isnan(corr_matrix[index, index]):
                statuses.append("constant")
            elif (np.abs(correlations) >= max_correlation).any():
                statuses.append("correlated")
            elif extended_inverse.diagonal().max() >= min(max_vif, COLLINEAR_VIF):
                statuses.append("inflated")
            else:
                statuses.append(STATUS_KEPT)
                selected = [*selected, index]
                inverse = extended_inverse
        vifs = dict(zip(selected, inverse.diagonal().tolist(), strict=True))
        return [
            (status, vifs.get(index))
            for index, status in zip(feature_indices, statuses, strict=True)
        ]


def _variance_inflation_factors(similarity: np.ndarray) -> list[float]:
    """Return the diagonal of the inverse matrix, with infinity for features in an exact linear dependency."""
    eigenvalues, eigenvectors = np.linalg.eigh(similarity)
    in_null_space = eigenvalues < RANK_TOLERANCE * eigenvalues.max(initial=0)
    squared_loadings = np.square(eigenvectors)
    vifs = squared_loadings[:, ~in_null_space] @ (1 / eigenvalues[~in_null_space])
    return np.where(
        squared_loadings[:, in_null_space].sum(axis=1) > DEPENDENCY_TOLERANCE,
        np.inf,
        vifs,
    ).tolist()


def _classify_vif(vif: float | None) -> tuple[float | None, str]:
    if vif is None:
        return None, "not_computable"
    if vif > COLLINEAR_VIF:
        return None, "high"
    return vif, (
        "low" if vif < MODERATE_VIF else "moderate" if vif < HIGH_VIF else "high"
    )
