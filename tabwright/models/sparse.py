"""Logistic regression on sparse one-hot features. Time and memory scale with the non-zeros, not the feature count."""

import math
import pickle
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    arrow_udf,
    col,
    concat,
    get,
    lit,
    pmod,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from tabwright.features.base import FeatureTransformer
from tabwright.features.persistence import Saveable
from tabwright.features.sparse import SparseOneHotModel, sparse_vector
from tabwright.functions.columns import column
from tabwright.functions.logistic import sigmoid
from tabwright.functions.sparse_newton import SparseBlock
from tabwright.models.predictor import feature_array
from tabwright.models.training import LabelSummary
from tabwright.problem import Problem
from tabwright.runtime import checkpoint

# Coefficients of rare indicators barely affect the objective, so it must converge to near machine precision.
TOLERANCE = 1e-12
MAX_ITERATIONS = 10_000
MAX_NEWTON_STEPS = 200
# Newton solver limit on coefficients outside the highest-cardinality column. At this size their Hessian takes 32 MB.
MAX_SHARED_COEFFICIENTS = 2_000
# Target block size, in rows and in Hessian entries between the block's local coefficients and the shared ones.
BLOCK_ROWS = 100_000
VALUES_PER_BLOCK = 4_000_000
BLOCKS_PER_TASK = 10


@dataclass(eq=False)
class Coefficients(Saveable):
    """Fitted model weights. ``coefficients`` lists all one-hot indicators first, then the numeric features."""

    intercept: float
    coefficients: list[float] = field(repr=False)


@dataclass(eq=False)
class SparseLogisticModel(FeatureTransformer):
    """Adds ``output``, the probability of class 1, from the one-hot indices in ``active`` and numeric ``measures``.

    If the training data has a single class, ``model`` is None and ``constant`` is predicted instead.
    """

    active: str
    width: int
    measures: Sequence[str]
    output: str
    model: Coefficients | None
    constant: float

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.model is None:
            return df.withColumn(self.output, lit(self.constant))
        indicator_coefs, numeric_coefs = np.split(
            np.append(self.model.coefficients, self.model.intercept), [self.width]
        )

        @arrow_udf("double")
        def predict_proba(
            active_indices: pa.Array, numeric_values: pa.Array
        ) -> pa.Array:
            row_indices = np.arange(len(active_indices)).repeat(
                active_indices.value_lengths().to_numpy()
            )
            margins = (
                numeric_values.flatten().to_numpy().reshape(-1, len(numeric_coefs))
                * numeric_coefs
            ).sum(axis=1)
            margins += np.bincount(
                row_indices,
                indicator_coefs[active_indices.flatten().to_numpy()],
                len(active_indices),
            )
            return pa.array(sigmoid(margins))

        return df.withColumn(
            self.output,
            predict_proba(
                column(self.active), _numeric_features_with_intercept(df, self.measures)
            ),
        )


def _numeric_features_with_intercept(
    df: DataFrame, numeric_cols: Sequence[str]
) -> Column:
    return array_append(feature_array(df, numeric_cols).cast("array<double>"), 1.0)


def fit_sparse_logistic(
    encoded_df: DataFrame,
    problem: Problem,
    encoder: SparseOneHotModel,
    numeric_cols: Sequence[str] = (),
    inverse_penalty: float = 1.0,
    output: str = "probability",
) -> SparseLogisticModel:
    """Fit by minimising ``inverse_penalty`` times the total log loss plus half the sum of squared coefficients.

    ``encoded_df`` holds the labelled rows transformed by ``encoder``. The intercept is not penalised. If at most one
    column has high cardinality, Newton's method is used and converges in about ten steps regardless of row count.
    Otherwise the fit falls back to MLlib's L-BFGS.
    """
    base_model = SparseLogisticModel(
        encoder.output, encoder.width, numeric_cols, output, None, 0.0
    )
    train_df = encoded_df.select(
        column(problem.label).cast("double").alias("label"),
        column(encoder.output).alias("active"),
        _numeric_features_with_intercept(encoded_df, numeric_cols).alias("measures"),
    )
    label_summary = LabelSummary.of(train_df, "label")
    n_coefs = encoder.width + len(numeric_cols) + 1
    if not label_summary.leave_something_to_learn(problem):
        return replace(base_model, constant=label_summary.constant(problem))
    high_card_range, hot_indices = _find_highest_cardinality_column(train_df, encoder)
    shared_indices = np.array(
        [
            *range(high_card_range.start),
            *hot_indices,
            *range(high_card_range.stop, n_coefs),
        ]
    )
    if len(shared_indices) > MAX_SHARED_COEFFICIENTS:
        coefs = _solve_lbfgs(
            train_df,
            encoder.width,
            n_coefs - 1,
            1 / (inverse_penalty * label_summary.n_rows),
        )
    else:
        n_blocks = math.ceil(
            max(
                label_summary.n_rows / BLOCK_ROWS,
                len(high_card_range) * len(shared_indices) / VALUES_PER_BLOCK,
            )
        )
        block_key = get(
            F.filter(
                "active",
                lambda index: index.between(
                    high_card_range.start, high_card_range.stop - 1
                ),
            ),
            0,
        )
        salt = xxhash64(spark_partition_id(), "active", "measures")
        block_id = pmod(
            when(block_key.isNull() | block_key.isin(hot_indices), salt).otherwise(
                xxhash64(block_key)
            ),
            lit(n_blocks),
        )
        blocks = _blocks(
            train_df.withColumn("block", block_id.cast("int")),
            n_blocks,
            shared_indices,
            n_coefs,
        )
        initial_coefs = np.append(
            np.zeros(n_coefs - 1), -math.log(label_summary.balancing_weight)
        )
        try:
            coefs = _solve_newton(
                blocks.persist(StorageLevel.MEMORY_AND_DISK),
                initial_coefs,
                shared_indices,
                1 / inverse_penalty,
            )
        finally:
            blocks.unpersist()
    return replace(
        base_model, model=Coefficients(float(coefs[-1]), coefs[:-1].tolist())
    )


def _find_highest_cardinality_column(
    df: DataFrame, encoder: SparseOneHotModel
) -> tuple[range, list[int]]:
    """Return the highest-cardinality column's index range, and its hot indices (those with too many rows for one block)."""
    ranges = (
        encoder.indicators.groupBy("column_name")
        .agg(F.min("number"), F.max("number") + 1)
        .collect()
    )
    index_range = max(
        (range(start, stop) for _, start, stop in sorted(ranges)),
        key=len,
        default=range(0),
    )
    active_df = df.selectExpr("explode(active) AS number").filter(
        f"number >= {index_range.start} AND number < {index_range.stop}"
    )
    hot_indices_df = (
        active_df.groupBy("number").count().filter(col("count") > BLOCK_ROWS)
    )
    return index_range, sorted(row.number for row in hot_indices_df.collect())


def _blocks(
    df: DataFrame, n_blocks: int, shared_indices: np.ndarray, n_coefs: int
) -> RDD:
    def serialise_block(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "entry": [
                    cloudpickle.dumps(SparseBlock.of(group, shared_indices, n_coefs))
                ]
            }
        )

    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_blocks, n_cores * math.ceil(n_blocks / (n_cores * BLOCKS_PER_TASK)))
    partitioned_df = df.withColumn("task", col("block") % n_tasks).repartitionById(
        n_tasks, "task"
    )
    serialised_df = partitioned_df.groupBy("task", "block").applyInArrow(
        serialise_block, "entry binary"
    )
    return serialised_df.rdd.map(lambda row: pickle.loads(row.entry))


def _solve_newton(
    blocks: RDD, coefs: np.ndarray, shared_indices: np.ndarray, penalty: float
) -> np.ndarray:
    """Run Newton's method with backtracking, halving any step that increases the objective."""
    best_coefs, best_objective = coefs, math.inf
    for _ in range(MAX_NEWTON_STEPS):
        objective, step, expected_decrease = _newton_step(
            blocks, coefs, shared_indices, penalty
        )
        if objective > best_objective * (1 + TOLERANCE):
            coefs = (coefs + best_coefs) / 2
        elif expected_decrease <= TOLERANCE * objective:
            return coefs + step
        else:
            best_coefs = coefs
            best_objective = objective
            coefs = coefs + step
    raise ArithmeticError(
        f"the sparse logistic model has not converged after {MAX_NEWTON_STEPS} steps"
    )


def _newton_step(
    blocks: RDD, coefs: np.ndarray, shared_indices: np.ndarray, penalty: float
) -> tuple[float, np.ndarray, float]:
    """Compute the objective, the Newton step and the expected decrease in the objective, in two passes over the blocks."""
    partial_sums = blocks.map(
        lambda block: block.equations(coefs, shared_indices, penalty)
    )
    loss, gradient, hessian = partial_sums.treeReduce(
        lambda left, right: list(map(np.add, left, right))
    )
    penalties = penalty * (shared_indices < len(coefs) - 1)
    gradient = gradient + penalties * coefs[shared_indices]
    step = np.zeros(len(coefs))
    shared_step = -np.linalg.solve(hessian + np.diag(penalties), gradient)
    step[shared_indices], expected_decrease = shared_step, -gradient @ shared_step / 2
    for local_indices, local_step, local_decrease in blocks.map(
        lambda block: block.own_step(coefs, shared_indices, penalty, shared_step)
    ).collect():
        step[local_indices], expected_decrease = (
            local_step,
            expected_decrease + local_decrease,
        )
    return loss + penalty * coefs[:-1] @ coefs[:-1] / 2, step, expected_decrease


def _solve_lbfgs(
    df: DataFrame, n_indicators: int, n_features: int, reg_param: float
) -> np.ndarray:
    indices = concat("active", lit(list(range(n_indicators, n_features))))
    values = concat(
        array_repeat(lit(1.0), size("active")),
        F.slice("measures", 1, n_features - n_indicators),
    )
    model = LogisticRegression(
        family="binomial",
        regParam=reg_param,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(
        checkpoint(
            df.select(
                "label", sparse_vector(n_features, indices, values).alias("features")
            )
        )
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the sparse logistic model has not converged after {MAX_ITERATIONS} steps"
        )
    return np.append(model.coefficients.toArray(), model.intercept)
