"""Optimisation of blend weights for minimum log loss, run for all groups in parallel."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    first,
    greatest,
    lit,
    when,
)

from tabwright.functions.numeric import sum_columns
from tabwright.functions.scores import PROBABILITY_EPSILON, log_loss
from tabwright.functions.weights import NewtonSearch, log_loss_derivatives
from tabwright.operators.blending import check_floors, weight_columns
from tabwright.operators.joins import LookupTable
from tabwright.operators.shards import SHARD_ROWS, ShardedScores
from tabwright.runtime import checkpoint

MAX_STEPS = 100
_NOT_CONVERGED_MESSAGE = (
    "the search for the weights of lowest log loss did not converge"
)


def log_loss_weights(
    df: DataFrame,
    label: str,
    models: Sequence[str],
    by: Sequence[str] = (),
    min_weights: Sequence[float] = (0.0,),
    id_col: str = "id",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Find the blend weights that sum to 1 and minimise ``log_loss``, per group and ``min_weight``.

    Each group is fitted on its ``n`` complete rows. Newton's method first solves each shard
    independently, which gives the final result for single-shard groups. A hot (multi-shard) group is
    warm-started from the weighted mean of its shards' weights, and its few remaining iterations use
    derivatives that Spark aggregates over all of its rows. A search that has not provably converged
    after ``MAX_STEPS`` iterations raises an error.
    """
    check_floors(min_weights, len(models))
    sharded = ShardedScores.of(df, label, models, by, id_col, shard_rows)
    solutions = _solve_shards(
        sharded, [float(min_weight) for min_weight in min_weights]
    )
    if sharded.has_hot_groups:
        solutions = _solve_hot_groups(sharded.hot(), solutions)
    return solutions.select(
        *sharded.group_columns(),
        "min_weight",
        "n",
        *[
            col("weights")[index].alias(name)
            for index, name in enumerate(weight_columns(models))
        ],
        col("loss").alias("log_loss"),
    )


def _solve_shards(sharded: ShardedScores, min_weights: list[float]) -> DataFrame:
    def solve_shard(scores: np.ndarray, labels: np.ndarray) -> dict[str, list]:
        uniform_weights = np.full(len(scores), 1 / len(scores))
        solutions = []
        for min_weight in min_weights:
            search = NewtonSearch(uniform_weights, math.inf, uniform_weights)
            for _ in range(MAX_STEPS):
                search = search.advance(
                    min_weight, *log_loss_derivatives(scores, labels, search.trial)
                )
                if search.trial is None:
                    break
            else:
                raise RuntimeError(_NOT_CONVERGED_MESSAGE)
            solutions.append(search)
        return {
            "min_weight": min_weights,
            "n": [len(labels)] * len(min_weights),
            "weights": [search.weights for search in solutions],
            "loss": [search.loss for search in solutions],
        }

    return sharded.apply(
        solve_shard, "min_weight double, n bigint, weights array<double>, loss double"
    )


def _solve_hot_groups(hot_shards: ShardedScores, shard_results: DataFrame) -> DataFrame:
    """Return one converged search per group and ``min_weight``. A search has converged once ``trial`` is null."""
    mean_weights = array(
        *[
            expr(f"sum(n * weights[{index}]) / sum(n)")
            for index in range(len(hot_shards.scores))
        ]
    )
    is_hot = count("*") > 1
    searches = checkpoint(
        shard_results.groupBy("group", "min_weight").agg(
            F.sum("n").alias("n"),
            when(is_hot, mean_weights).otherwise(first("weights")).alias("weights"),
            when(is_hot, math.inf).otherwise(first("loss")).alias("loss"),
            when(is_hot, mean_weights).alias("trial"),
        )
    )
    converged = searches.where("trial IS NULL")
    for _ in range(MAX_STEPS):
        active_searches = LookupTable.of(searches.where("trial IS NOT NULL"))
        if active_searches.is_empty:
            return converged
        searches = checkpoint(_step_searches(hot_shards, active_searches))
        converged = converged.unionByName(searches.where("trial IS NULL"))
    raise RuntimeError(_NOT_CONVERGED_MESSAGE)


def _step_searches(hot_shards: ShardedScores, searches: LookupTable) -> DataFrame:
    """Advance each active search by one step, computing its trial loss, gradient and Hessian in a single scan."""
    label, trial = col("label"), col("trial")
    scores = [col(name) for name in hot_shards.scores]
    likelihoods = [
        greatest(when(label == 1, score).otherwise(1 - score), lit(PROBABILITY_EPSILON))
        for score in scores
    ]
    blend_score, blend_likelihood = (
        sum_columns(trial[index] * term for index, term in enumerate(terms))
        for terms in (scores, likelihoods)
    )
    likelihood_ratios = [likelihood / blend_likelihood for likelihood in likelihoods]
    derivatives = (
        searches.attach(hot_shards.rows, ["group"], "inner")
        .groupBy("group", "min_weight")
        .agg(
            avg(log_loss(label, blend_score)).alias("trial_loss"),
            array(*[-avg(ratio) for ratio in likelihood_ratios]).alias("gradient"),
            array(
                *[
                    avg(ratio_i * ratio_j)
                    for ratio_i in likelihood_ratios
                    for ratio_j in likelihood_ratios
                ]
            ).alias("hessian"),
        )
    )
    output_cols = searches.frame.columns

    def advance_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            updated_searches = [
                NewtonSearch(row.weights, row.loss, row.trial).advance(
                    row.min_weight,
                    row.trial_loss,
                    row.gradient,
                    row.hessian.reshape(len(row.gradient), -1),
                )
                for row in batch.itertuples()
            ]
            yield batch.assign(
                **pd.DataFrame(
                    updated_searches, columns=NewtonSearch._fields, index=batch.index
                )
            )[output_cols]

    return searches.frame.join(derivatives, ["group", "min_weight"]).mapInPandas(
        advance_batches, searches.frame.schema
    )
