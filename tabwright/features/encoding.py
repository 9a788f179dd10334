"""One-hot and ordinal encoders. Categories are matched exactly, and vocabularies are fixed at fit time."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    when,
)

from tabwright.features.base import FeatureTransformer, MergeableEstimator
from tabwright.features.folds import SharedFoldRows
from tabwright.features.lookup import CategoryLookup, collect_if_small
from tabwright.functions.columns import (
    FEATURE_NAME,
    column,
    columns,
    collection_literal,
    unpivot_columns,
    quoted,
    require_choice,
)
from tabwright.functions.text import MISSING_CATEGORY, category, text
from tabwright.operators.distributions import unpivot_categorical
from tabwright.operators.joins import LookupTable
from tabwright.operators.ordering import with_row_number

MAX_UNKNOWN_VALUES_SHOWN = 20
# Large vocabularies are split into arrays of this size before being joined to the input.
VOCABULARY_CHUNK_SIZE = 1000


def raise_on_unknown_categories(
    df: DataFrame, unknown_exprs: Mapping[str, Column]
) -> None:
    """Raise ``ValueError`` if any expression is non-null. The expressions must be null for known categories."""
    _raise_on_unknown_values(
        unpivot_columns(df, unknown_exprs).filter("value IS NOT NULL").distinct()
    )


def _raise_on_unknown_values(unknown_df: DataFrame) -> None:
    unknown_rows = (
        unknown_df.orderBy("column_name", "value")
        .limit(MAX_UNKNOWN_VALUES_SHOWN + 1)
        .collect()
    )
    if unknown_rows:
        preview = ", ".join(
            f"{name}={value!r}"
            for name, value in unknown_rows[:MAX_UNKNOWN_VALUES_SHOWN]
        )
        raise ValueError(
            f"unknown categories: {preview}{' and more' * (len(unknown_rows) > MAX_UNKNOWN_VALUES_SHOWN)}"
        )


@dataclass(eq=False)
class OneHotModel(FeatureTransformer):
    """Add one-hot indicator columns from fixed vocabularies."""

    vocabularies: Mapping[str, Sequence[str]]
    output: str
    strict: bool
    drop: str | None
    drop_original: bool

    def slot(self, name: str) -> Column:
        """Return the 0-based index of the row's value in the column's vocabulary, or null if it is unseen."""
        index_by_value = {
            value: index for index, value in enumerate(self.vocabularies[name])
        }
        return collection_literal(index_by_value, "map<string, int>")[category(name)]

    def features(self, name: str) -> dict[int, str]:
        """Return the column's indicator names, keyed by vocabulary index."""
        vocabulary = self.vocabularies[name]
        start = int(
            self.drop == "first" or (self.drop == "if_binary" and len(vocabulary) == 2)
        )
        return {
            index: self.output.format(column=name, value=value)
            for index, value in enumerate(vocabulary)
            if index >= start
        }

    def active_features(self) -> Column:
        """Return the sparse form of the encoding: an array of the names of the indicators set to 1."""
        active = []
        for name, vocabulary in self.vocabularies.items():
            feature_by_value = {
                vocabulary[index]: feature
                for index, feature in self.features(name).items()
            }
            active.append(
                collection_literal(feature_by_value, "map<string, string>")[
                    category(name)
                ]
            )
        return array_compact(array(*active))

    def _transform(self, df: DataFrame) -> DataFrame:
        names = self.usable(df, self.vocabularies)
        if self.strict and names:
            raise_on_unknown_categories(
                df,
                {
                    name: when(self.slot(name).isNull(), category(name))
                    for name in names
                },
            )
        slot_cols = {name: f"__slot_{index}" for index, name in enumerate(names)}
        features = {
            f"int({slot_cols[name]} <=> {slot})": feature
            for name in names
            for slot, feature in self.features(name).items()
        }
        safe_names = dict(
            zip(
                features,
                _make_safe_column_names(features.values(), df.columns),
                strict=True,
            )
        )
        cols_with_metadata = {
            name: column(name).alias(
                name, metadata={FEATURE_NAME: features[indicator_sql]}
            )
            for indicator_sql, name in safe_names.items()
            if name != features[indicator_sql]
        }
        return (
            df.withColumns({slot_cols[name]: self.slot(name) for name in names})
            .selectExpr(
                "*",
                *[
                    f"{indicator_sql} AS {quoted(name)}"
                    for indicator_sql, name in safe_names.items()
                ],
            )
            .withColumns(cols_with_metadata)
            .drop(*slot_cols.values(), *(names if self.drop_original else ()))
        )


def _make_safe_column_names(
    feature_names: Iterable[str], existing_cols: Iterable[str]
) -> list[str]:
    """Return unique column names that are safe to use in Spark SQL.

    Spark is case-insensitive, so colliding names get a numeric suffix, as in ``gender_male~2``.
    ``${`` is rewritten so that a category value cannot trigger SQL variable substitution.
    """
    used_names = {name.casefold() for name in existing_cols}
    safe_names = []
    for name in (feature.replace("${", "$_{") for feature in feature_names):
        candidates = (
            name if suffix == 1 else f"{name}~{suffix}" for suffix in count(1)
        )
        safe_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.casefold() not in used_names
            )
        )
        used_names.add(safe_names[-1].casefold())
    return safe_names


@dataclass(eq=False)
class OneHotEncoder(MergeableEstimator):
    """Create one 0/1 column per training category, in code point order with the missing category last.

    Unseen values encode as all zeros, or raise an error listing them if ``strict`` is set. ``drop`` omits the first
    indicator of every column (``"first"``) or of binary columns only (``"if_binary"``). Rare categories are never
    dropped: exceeding ``max_features`` raises an error, in which case use ``SparseOneHotEncoder`` or another encoder.
    """

    names: Sequence[str]
    output: str = "{column}_{value}"
    strict: bool = False
    drop: str | None = None
    drop_original: bool = False
    max_features: int = 10_000

    def __post_init__(self):
        super().__post_init__()
        require_choice("drop option", self.drop, (None, "first", "if_binary"))

    def inputs(self, df: DataFrame) -> list[str]:
        return self.usable(df, self.names)

    def learn(self, df: DataFrame) -> OneHotModel:
        exprs = {name: category(name) for name in self.inputs(df)}
        category_rows = (
            unpivot_columns(df, exprs, value="category")
            .distinct()
            .take(self.max_features + 1)
            if exprs
            else []
        )
        return self._model(list(exprs), category_rows)

    def learn_folds(self, rows: SharedFoldRows) -> dict[int, OneHotModel]:
        exprs = {name: category(name) for name in self.inputs(rows.frame)}
        category_rows = rows.statistics(exprs).take(
            len(rows.folds) * self.max_features + 1
        )
        return {
            fold: self._model(list(exprs), fold_rows)
            for fold, fold_rows in rows.per_fold(category_rows).items()
        }

    def _model(self, names: Sequence[str], category_rows: Sequence[Row]) -> OneHotModel:
        if len(category_rows) > self.max_features:
            raise ValueError(
                f"{', '.join(names)} would need more than {self.max_features} indicator columns"
            )
        vocabularies = {name: [] for name in names}
        for row in sorted(
            category_rows,
            key=lambda row: (row.category == MISSING_CATEGORY, row.category),
        ):
            vocabularies[row.column_name].append(row.category)
        return OneHotModel(
            vocabularies, self.output, self.strict, self.drop, self.drop_original
        )


def one_hot_encode_long(
    train_df: DataFrame,
    df: DataFrame,
    names: Sequence[str],
    keep_cols: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """One-hot encode ``df`` in long format, returning ``keep_cols``, ``feature`` and ``indicator`` per row and feature.

    Feature names match those of ``OneHotEncoder``. Features are rows rather than columns, so their number is unlimited.
    """
    exprs = {name: category(name) for name in names}
    vocab_df = unpivot_columns(train_df, exprs).distinct()
    long_df = unpivot_columns(df, exprs, keep_cols)
    if strict:
        _raise_on_unknown_values(long_df.select(*vocab_df.columns).subtract(vocab_df))
    if (vocab_rows := collect_if_small(vocab_df, "value")) is not None:
        vocabs = {
            name: [row.value for row in vocab_rows if row.column_name == name]
            for name in names
        }
        with_vocab_df = long_df.withColumn(
            "__known",
            collection_literal(vocabs, "map<string, array<string>>")[
                col("column_name")
            ],
        )
    else:
        chunk_id = floor(col("place") / VOCABULARY_CHUNK_SIZE).alias("chunk")
        chunks = with_row_number(vocab_df, ["column_name"], ["value"]).groupBy(
            "column_name", chunk_id
        )
        chunks = LookupTable.of(
            chunks.agg(collect_list("value").alias("__known")).drop("chunk")
        )
        with_vocab_df = chunks.attach(long_df, ["column_name"], "inner")
    vocab_col = col("__known")
    feature = concat("column_name", lit("_"), vocab_col)
    indicator = (col("value") == vocab_col).cast("int")
    exploded_df = with_vocab_df.withColumn("__known", explode(vocab_col))
    return exploded_df.select(
        *columns(keep_cols), feature.alias("feature"), indicator.alias("indicator")
    )


@dataclass(eq=False)
class OrdinalModel(FeatureTransformer):
    """Add ordinal codes from explicit or learned category orders."""

    names: Sequence[str]
    orders: Mapping[str, Sequence[str]]
    learned: CategoryLookup
    output: str
    unknown: int
    strict: bool
    drop_original: bool

    def _transform(self, df: DataFrame) -> DataFrame:
        names = self.usable(df, self.names)
        position_cols = {
            name: f"__position_{index}" for index, name in enumerate(names)
        }
        explicit_lookup = CategoryLookup.of_entries(
            (name, value, [position])
            for name, order in self.orders.items()
            for position, value in enumerate(order)
        )
        for lookup, is_explicit in ((explicit_lookup, True), (self.learned, False)):
            if keys := {
                name: text(name)
                for name in names
                if (name in self.orders) == is_explicit
            }:
                df = lookup.apply(
                    df,
                    keys,
                    lambda name, values: {position_cols[name]: values[0].cast("int")},
                )
        if self.strict and names:
            raise_on_unknown_categories(
                df,
                {
                    name: when(col(position_cols[name]).isNull(), category(name))
                    for name in names
                },
            )
        encoded_cols = {
            self.output.format(column=name): coalesce(
                position_cols[name], lit(self.unknown)
            )
            for name in names
        }
        cols_to_drop = [
            name for name in names if self.drop_original and name not in encoded_cols
        ]
        return df.withColumns(encoded_cols).drop(*position_cols.values(), *cols_to_drop)


@dataclass(eq=False)
class OrdinalEncoder(MergeableEstimator):
    """Encode each value as its 0-based index in the column's explicit order, or else in the sorted training values.

    Nulls and unseen values encode as ``unknown``, or raise an error listing them if ``strict`` is set.
    """

    names: Sequence[str]
    orders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    output: str = "{column}_encoded"
    unknown: int = -1
    strict: bool = False
    drop_original: bool = False

    def _unordered(self, df: DataFrame) -> list[str]:
        return [name for name in self.usable(df, self.names) if name not in self.orders]

    def inputs(self, df: DataFrame) -> list[str]:
        return self.usable(df, self.names) if self._unordered(df) else []

    def learn(self, df: DataFrame) -> OrdinalModel:
        return self._model(df, _build_ordinal_lookup(df, self._unordered(df)))

    def learn_folds(self, rows: SharedFoldRows) -> dict[int, OrdinalModel]:
        names = self._unordered(rows.frame)
        categories_df = rows.statistics({name: text(name) for name in names})
        if (
            category_rows := collect_if_small(
                categories_df, "category", len(rows.folds)
            )
        ) is None:
            ranked_df = with_row_number(
                categories_df, ["fold", "column_name"], ["category"]
            )
            lookups = CategoryLookup.per_fold(
                ranked_df, names, array(col("place") - 1), rows.folds
            )
        else:
            lookups = {
                fold: _index_categories(fold_rows)
                for fold, fold_rows in rows.per_fold(category_rows).items()
            }
        return {
            fold: self._model(rows.frame, lookup) for fold, lookup in lookups.items()
        }

    def _model(self, df: DataFrame, lookup: CategoryLookup) -> OrdinalModel:
        names = self.usable(df, self.names)
        orders = {
            name: list(self.orders[name]) for name in names if name in self.orders
        }
        return OrdinalModel(
            names,
            orders,
            lookup,
            self.output,
            self.unknown,
            self.strict,
            self.drop_original,
        )


def _build_ordinal_lookup(df: DataFrame, names: Sequence[str]) -> CategoryLookup:
    if not names:
        return CategoryLookup()
    categories_df = unpivot_categorical(df, names).distinct()
    rows = collect_if_small(categories_df, "category")
    if rows is None:
        ranked_df = with_row_number(categories_df, ["column_name"], ["category"])
        return CategoryLookup.of_table(
            ranked_df.withColumn("numbers", array(col("place") - 1)), names
        )
    return _index_categories(rows)


def _index_categories(rows: Sequence[Row]) -> CategoryLookup:
    """Build a lookup of each category's 0-based index within its column, in input order."""
    counters = defaultdict(count)
    entries = (
        (row.column_name, row.category, [next(counters[row.column_name])])
        for row in rows
    )
    return CategoryLookup.of_entries(entries)
