"""Clipping, imputation and scaling of numeric columns using training set statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit
from pyspark.sql.types import DoubleType, FloatType

from tabwright.features.base import FeatureTransformer, MergeableEstimator
from tabwright.features.folds import SharedFoldRows
from tabwright.functions.numeric import clamp, finite, stable_stddev, stable_mean
from tabwright.operators.quantiles import Level, level_as_fraction, quantiles

DEFAULT_CLIP_QUANTILE = 0.995


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    float_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns(
        {field.name: finite(field.name).cast(field.dataType) for field in float_fields}
    )


@dataclass(frozen=True)
class ClipRule:
    """Clip to the ``lower`` and ``upper`` quantiles, then to the constants ``cap`` and ``floor``. All are optional."""

    lower: Level | None = None
    upper: Level | None = None
    floor: float | None = None
    cap: float | None = None

    @classmethod
    def symmetric(cls, level: Level) -> Self:
        """Create a two-tailed rule. For levels up to 0.5 only the upper bound is meaningful, so no lower one is set."""
        return cls(
            lower=1 - level_as_fraction(level) if level > 0.5 else None, upper=level
        )

    @property
    def levels(self) -> list[Level]:
        return [level for level in (self.lower, self.upper) if level is not None]

    def bounds(self, quantile_values: Sequence[float]) -> list[float | None]:
        """Return the lower and upper bounds, given the quantile values at ``levels``."""
        value_by_level = dict(zip(self.levels, quantile_values, strict=False))
        lower = [
            bound
            for bound in (value_by_level.get(self.lower), self.floor)
            if bound is not None
        ]
        upper = [
            bound
            for bound in (value_by_level.get(self.upper), self.cap)
            if bound is not None
        ]
        return [max(lower, default=None), min(upper, default=None)]


@dataclass(eq=False)
class ClipModel(FeatureTransformer):
    """Clips each column to its lower and upper bounds."""

    bounds: Mapping[str, Sequence[float | None]]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: clamp(finite(name), *self.bounds[name])
                for name in self.usable(df, self.bounds)
            }
        )


@dataclass(eq=False)
class Clipper(MergeableEstimator):
    """Clip each column in place by its rule. A nonzero ``relative_error`` uses single-scan approximate quantiles."""

    rules: Mapping[str, ClipRule]
    relative_error: float = 0.0

    @classmethod
    def both_tails(
        cls,
        columns: Sequence[str],
        levels: Mapping[str, float] | None = None,
        default: float = DEFAULT_CLIP_QUANTILE,
        relative_error: float = 0.0,
    ) -> Self:
        """Winsorise each column at its 1 - q and q quantiles, taking q from ``levels`` or else ``default``."""
        return cls(
            {
                name: ClipRule.symmetric((levels or {}).get(name, default))
                for name in columns
            },
            relative_error,
        )

    def inputs(self, df: DataFrame) -> list[str]:
        return self.usable(df, self.rules)

    def learn(self, df: DataFrame) -> ClipModel:
        rules = {name: self.rules[name] for name in self.inputs(df)}
        quantile_values = quantiles(
            df, {name: rule.levels for name, rule in rules.items()}, self.relative_error
        )
        return ClipModel(
            {
                name: rule.bounds(quantile_values.get(name, ()))
                for name, rule in rules.items()
            }
        )

    def learn_folds(self, fold_data: SharedFoldRows) -> dict[int, ClipModel]:
        columns = self.inputs(fold_data.frame)
        wide_df, aliases = fold_data.side_by_side(columns)
        levels = {
            alias: self.rules[name].levels for (_, name), alias in aliases.items()
        }
        quantile_values = quantiles(wide_df, levels, self.relative_error)
        return {
            fold: ClipModel(
                {
                    name: self.rules[name].bounds(
                        quantile_values.get(aliases[fold, name], ())
                    )
                    for name in columns
                }
            )
            for fold in fold_data.folds
        }


def compute_mean_and_stddev(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the mean and population stddev of each column's finite values, omitting columns that have none."""
    aggregates = [
        array(stable_mean(value), stable_stddev(value))
        for value in map(finite, columns)
    ]
    column_stats = zip(
        columns, df.agg(*aggregates).first() if columns else (), strict=True
    )
    return {
        name: (mean, stddev)
        for name, (mean, stddev) in column_stats
        if mean is not None
    }


@dataclass(eq=False)
class FillModel(FeatureTransformer):
    """Replaces null and non-finite values with a per-column fill value."""

    fills: Mapping[str, float | None]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: coalesce(finite(name), lit(self.fills[name]))
                for name in self.usable(df, self.fills)
            }
        )


@dataclass(eq=False)
class MeanImputer(MergeableEstimator):
    """Impute null and non-finite values with the training mean, if defined.

    ``centred`` lists columns whose mean is 0 by construction; they are filled with exactly 0 to avoid rounding error.
    """

    names: Sequence[str]
    centred: Sequence[str] = ()

    def inputs(self, df: DataFrame) -> list[str]:
        return self.usable(df, self.names)

    def learn(self, df: DataFrame) -> FillModel:
        columns = self.inputs(df)
        return self._model(
            columns,
            (
                df.agg(*[stable_mean(finite(name)) for name in columns]).first()
                if columns
                else ()
            ),
        )

    def learn_folds(self, fold_data: SharedFoldRows) -> dict[int, FillModel]:
        columns = self.inputs(fold_data.frame)
        means_by_fold = dict(
            fold_data.statistics(None, list(map(finite, columns)))
            .select("fold", "means")
            .collect()
        )
        return {
            fold: self._model(columns, means_by_fold.get(fold, [None] * len(columns)))
            for fold in fold_data.folds
        }

    def _model(
        self, columns: Sequence[str], means: Sequence[float | None]
    ) -> FillModel:
        fill_values = dict(zip(columns, means, strict=True))
        return FillModel(
            fill_values
            | {name: 0.0 for name in self.centred if fill_values.get(name) is not None}
        )


@dataclass(eq=False)
class ScaleModel(FeatureTransformer):
    """Centres and scales each column using fitted statistics."""

    centres_and_scales: Mapping[str, Sequence[float | None]]
    output: str
    fill: float | None

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled_cols = {}
        for name in self.usable(df, self.centres_and_scales):
            centre, scale = self.centres_and_scales[name]
            value = (finite(name) - lit(centre)) / scale
            scaled_cols[self.output.format(column=name)] = coalesce(
                value, lit(self.fill)
            )
        return df.withColumns(scaled_cols)


@dataclass(eq=False)
class Standardizer(MergeableEstimator):
    """Subtract the training mean and divide by the population standard deviation, or by 1 if that is 0.

    ``output`` is the template for output column names, and ``fill`` replaces missing values in the output.
    """

    names: Sequence[str]
    output: str = "{column}"
    fill: float | None = None

    def inputs(self, df: DataFrame) -> list[str]:
        return self.usable(df, self.names)

    def learn(self, df: DataFrame) -> ScaleModel:
        columns = self.inputs(df)
        return self._model(columns, compute_mean_and_stddev(df, columns))

    def learn_folds(self, fold_data: SharedFoldRows) -> dict[int, ScaleModel]:
        columns = self.inputs(fold_data.frame)
        moments_by_fold = {fold: {} for fold in fold_data.folds}
        for row in fold_data.statistics(None, list(map(finite, columns))).collect():
            column_stats = zip(columns, row.means, row.deviations, strict=True)
            moments_by_fold[row.fold] = {
                name: (mean, stddev)
                for name, mean, stddev in column_stats
                if mean is not None
            }
        return {
            fold: self._model(columns, moments)
            for fold, moments in moments_by_fold.items()
        }

    def _model(
        self, columns: Sequence[str], moments: Mapping[str, tuple[float, float]]
    ) -> ScaleModel:
        fitted_stats = {
            name: (mean, stddev or 1.0) for name, (mean, stddev) in moments.items()
        }
        centres_and_scales = {
            name: fitted_stats.get(name, (None, 1.0)) for name in columns
        }
        return ScaleModel(centres_and_scales, self.output, self.fill)
