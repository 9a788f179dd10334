"""Exact regression and classification metrics, computed for all models, folds or runs in one job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    nullif,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegerType

from tabwright.functions.columns import column, columns, unpivot_columns
from tabwright.functions.numeric import finite, is_non_constant
from tabwright.functions.scores import binary_label, log_loss, predicted_class
from tabwright.operators.many_aucs import counted_aucs
from tabwright.operators.ordering import concordance, compute_range_boundaries
from tabwright.problem import Problem

# Sentinel for a null fold number, larger than any valid one.
_NO_FOLD = 2**31


def regression_scores(
    df: DataFrame, label: str, models: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mse``, ``rmse``, ``mae`` and ``r2`` per group and model column, over finite predictions."""

    def build_metrics(model: str) -> Column:
        residual = finite(label) - finite(model)
        actual = when(residual.isNotNull(), column(label))
        mse = avg(residual * residual)
        return struct(
            lit(model).alias("model"),
            count(residual).alias("n"),
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            avg(F.abs(residual)).alias("mae"),
            when(is_non_constant(actual), 1 - try_divide(mse, var_pop(actual))).alias(
                "r2"
            ),
        )

    metrics = df.groupBy(*columns(by)).agg(
        array(*map(build_metrics, models)).alias("scores")
    )
    return metrics.select(*columns(by), inline("scores"))


def _select_labels_and_scores(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    scored = df.select(
        *columns(by), binary_label(label).alias("label"), finite(score).alias("score")
    )
    return scored.filter("label IS NOT NULL AND score IS NOT NULL")


def score_tally(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows with a negative and a positive ``label`` per group and distinct ``score``."""
    return scored.groupBy(*columns(by), "score").agg(
        expr("count_if(label = 0) AS n_negative"),
        expr("count_if(label = 1) AS n_positive"),
    )


def auc_from_counts(
    score_counts: DataFrame,
    by: Sequence[str],
    cuts: Sequence[float],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute AUC per group: the probability that a positive row outscores a negative one, counting ties as half."""
    pair_counts = concordance(
        score_counts, by, "score", ["n_negative", "n_positive"], cuts, totals
    )
    n_pairs = col("n_negative").cast("double") * col("n_positive")
    return pair_counts.withColumn(
        "auc", try_divide(n_pairs + col("concordance"), 2 * n_pairs)
    )


def classification_scores(
    df: DataFrame,
    label: str,
    score: str = "probability",
    by: Sequence[str] = (),
    inclusive: bool = False,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Compute ``n``, exact ``auc``, ``accuracy``, ``log_loss`` and ``n_predicted_positive`` per group.

    If ``inclusive`` is true, a score of exactly 0.5 is classified as 1. ``cuts`` are computed from ``df``
    by default. If ``df`` is expensive to compute, derive them from the raw scores with
    ``compute_range_boundaries`` instead.
    """
    scored = _select_labels_and_scores(df, label, score, by)
    n_negative = col("n_negative")
    n_positive = col("n_positive")
    score_value = col("score")
    predicted = predicted_class(score_value, inclusive)
    totals = {
        "n_predicted_positive": predicted * (n_negative + n_positive),
        "n_right": when(predicted == 1, n_positive).otherwise(n_negative),
        "loss": n_negative * log_loss(0, score_value)
        + n_positive * log_loss(1, score_value),
    }
    cuts = compute_range_boundaries(scored, "score") if cuts is None else cuts
    n = n_negative + n_positive
    return auc_from_counts(
        score_tally(scored, by).withColumns(totals), by, cuts, list(totals)
    ).select(
        *columns(by),
        n.alias("n"),
        "auc",
        (col("n_right") / n).alias("accuracy"),
        (col("loss") / n).alias("log_loss"),
        "n_predicted_positive",
    )


def classification_metrics_by_model(
    df: DataFrame, label: str, models: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``classification_scores`` for a table with one probability column per ``model``."""
    unpivoted = unpivot_columns(
        df,
        {model: column(model) for model in models},
        [*by, label],
        "model",
        "probability",
    )
    return classification_scores(unpivoted, label, by=[*by, "model"])


def estimated_auc(
    df: DataFrame,
    label: str,
    score: str = "probability",
    by: Sequence[str] = (),
    max_error: float = 0.002,
) -> DataFrame:
    """Compute exact class counts and an approximate ``auc`` per group, within ``max_error`` for any scores.

    Each class is summarised by a fixed number of evenly spaced quantiles, and the AUC is computed from those.
    The error budget is split equally between the quantile spacing and the quantile sketches.
    Duplicate quantile values are merged immediately, so a class never has more points than distinct scores.
    """
    n_points = round(2 / max_error)

    def build_weighted_point(start: Column, index: Column) -> Column:
        weight = coalesce(get("starts", index + 1), lit(n_points)) - start
        return struct(
            index.alias("point"),
            col("points")[start].alias("score"),
            weight.alias("mass"),
        )

    probabilities_sql = ", ".join(
        f"{(index + 0.5) / n_points}D" for index in range(n_points)
    )
    quantile_points = (
        _select_labels_and_scores(df, label, score, by)
        .groupBy(*columns(by), "label")
        .agg(
            count("*").alias("n"),
            expr(
                f"percentile_approx(score, array({probabilities_sql}), {2 * n_points}) AS points"
            ),
        )
        .withColumn(
            "starts",
            expr(
                f"filter(sequence(0, {n_points - 1}), i -> i = 0 OR points[i] > points[i - 1])"
            ),
        )
        .select(
            *columns(by),
            "label",
            "n",
            inline(transform("starts", build_weighted_point)),
        )
    )
    score_counts = quantile_points.groupBy(*columns(by), "score").agg(
        expr("sum(mass * (1 - label)) AS n_negative"),
        expr("sum(mass * label) AS n_positive"),
        expr("sum(IF(point = 0, n * (1 - label), 0)) AS negative_rows"),
        expr("sum(IF(point = 0, n * label, 0)) AS positive_rows"),
    )
    return auc_from_counts(
        score_counts, by, (), ["negative_rows", "positive_rows"]
    ).select(
        *columns(by),
        col("positive_rows").alias("n_positive"),
        col("negative_rows").alias("n_negative"),
        "auc",
    )


def class_report(
    df: DataFrame, label: str, score: str = "probability", by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support for classes 0 and 1 and their macro and weighted averages.

    A metric with a zero denominator is reported as 0.
    """
    confusion_counts = (
        _select_labels_and_scores(df, label, score, by)
        .withColumn("predicted", predicted_class("score"))
        .groupBy(*columns(by))
        .agg(
            count("*").alias("n"),
            expr("array(count_if(label = 0), count_if(label = 1)) AS actual"),
            expr("array(count_if(predicted = 0), count_if(predicted = 1)) AS claimed"),
            expr(
                "array(count_if(label = 0 AND predicted = 0), count_if(label = 1 AND predicted = 1)) AS hits"
            ),
        )
    )
    n = col("n")
    n_actual = col("actual")
    n_predicted = col("claimed")
    n_correct = col("hits")
    denominators = {
        "precision_score": [n_predicted[k] for k in (0, 1)],
        "recall_score": [n_actual[k] for k in (0, 1)],
        "f1_score": [(n_predicted[k] + n_actual[k]) / 2 for k in (0, 1)],
    }
    per_class = {
        name: [zeroifnull(try_divide(n_correct[k], denominator[k])) for k in (0, 1)]
        for name, denominator in denominators.items()
    }

    def build_entry(
        name: str, weights: tuple[Column | float, Column | float], support: Column
    ) -> Column:
        averages = [
            (weights[0] * values[0] + weights[1] * values[1]).alias(metric)
            for metric, values in per_class.items()
        ]
        return struct(lit(name).alias("entry"), *averages, support.alias("support"))

    entries = array(
        build_entry("0", (1.0, 0.0), n_actual[0]),
        build_entry("1", (0.0, 1.0), n_actual[1]),
        build_entry("macro", (0.5, 0.5), n),
        build_entry(
            "weighted", (try_divide(n_actual[0], n), try_divide(n_actual[1], n)), n
        ),
    )
    return confusion_counts.select(
        *columns(by),
        inline(entries),
        try_divide(n_correct[0] + n_correct[1], n).alias("accuracy"),
    )


def selection_scores(
    df: DataFrame, problem: Problem, models: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and the model selection ``score``: AUC for classification, MSE for regression."""
    if problem.is_classification:
        scores = classification_metrics_by_model(
            df, problem.label, models, by
        ).withColumnRenamed("auc", "score")
    else:
        scores = regression_scores(df, problem.label, models, by).withColumnRenamed(
            "mse", "score"
        )
    return scores.select(*columns(by), "model", "n", "score")


def _auc_by_fold(df: DataFrame, label: str, models: Sequence[str]) -> DataFrame:
    """Compute ``selection_scores`` for classifiers per integer ``fold``, shuffling scores as arrays instead of rows."""
    score_arrays = df.select(
        coalesce("fold", lit(_NO_FOLD)).alias("part"),
        binary_label(label).alias("label"),
        array(*map(finite, models)).cast("array<double>").alias("scores"),
    )
    return counted_aucs(score_arrays.filter("label IS NOT NULL")).select(
        nullif("part", lit(_NO_FOLD)).cast("int").alias("fold"),
        lit(list(models))[col("slot").cast("int")].alias("model"),
        "n",
        col("auc").alias("score"),
    )


def fold_scores(df: DataFrame, problem: Problem, models: Sequence[str]) -> DataFrame:
    """Compute RMSE or AUC per model and ``fold``, with their population standard deviation and the pooled score."""
    # Duplicate each row so it counts towards both its own fold and the pooled score, which has a null fold.
    exploded = df.withColumn("fold", explode(array("fold", lit(None))))
    if problem.is_classification and exploded.schema["fold"].dataType == IntegerType():
        scores = _auc_by_fold(exploded, problem.label, models)
    else:
        scores = selection_scores(exploded, problem, models, ["fold"]).filter("n > 0")
    score = col("score") if problem.is_classification else sqrt("score")
    is_pooled = col("fold").isNull()
    model_window = Window.partitionBy("model")
    return scores.select(
        "model",
        "fold",
        "n",
        score.alias("fold_score"),
        F.max(when(is_pooled, score)).over(model_window).alias("pooled_score"),
        stddev_pop(when(~is_pooled, score)).over(model_window).alias("fold_std"),
    ).filter(~is_pooled)


def prediction_statistics(prediction: Column, suffix: str) -> list[Column]:
    """Return aggregates for the count, min, max, mean and sample standard deviation of the non-null predictions."""
    agg_funcs = {"min": F.min, "max": F.max, "mean": avg, "std": stddev_samp}
    return [
        count(prediction).alias("n_predictions"),
        *[
            agg_func(prediction).alias(f"{name}_{suffix}")
            for name, agg_func in agg_funcs.items()
        ],
    ]
