"""Shared test helpers: DataFrame builders, result readers and brute-force reference implementations."""

from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pandas as pd

from tabwright.runtime import create_local_df

NAN, INF = float("nan"), float("inf")


def table(spark, schema, *columns):
    """Create a DataFrame from one list of values per column."""
    return create_local_df(
        spark,
        zip(
            *(np.asarray(column, dtype=object).tolist() for column in columns),
            strict=True,
        ),
        schema,
    )


def table_with_ids(spark, schema, *columns):
    """Create a DataFrame like ``table``, prepending a zero-based ``id`` column."""
    return table(spark, f"id bigint, {schema}", range(len(columns[0])), *columns)


def frame(df, *sort_cols):
    """Collect a DataFrame to pandas, sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def values(df, col_name, sort_col="id"):
    return df.toArrow().sort_by(sort_col)[col_name].to_pylist()


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def stored(data_dir, name):
    """Read a Parquet table from the data directory into pandas, replacing infinities with NaN."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet").replace([INF, -INF], NAN)


def report(output_dir, name):
    """Read the latest version of a CSV report into pandas without using Spark."""
    latest_dir = max(path for path in Path(output_dir, name).iterdir() if path.is_dir())
    return pd.concat(
        [pd.read_csv(path) for path in sorted(latest_dir.rglob("*.csv"))],
        ignore_index=True,
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order (tolerance 1e-9)."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]

    def sort_rows(pdf):
        sort_cols = sorted(pdf.columns, key=lambda name: pdf[name].dtype.kind == "f")
        return pdf.loc[pdf.round(7).sort_values(sort_cols).index].reset_index(drop=True)

    pd.testing.assert_frame_equal(
        sort_rows(actual.to_pandas()),
        sort_rows(expected.to_pandas()),
        rtol=1e-9,
        atol=1e-9,
    )


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean()) / 2


def mean_log_loss(labels, scores):
    """Return the mean log loss of a score vector, or of each row of a score matrix."""
    probs = np.clip(np.asarray(scores), 1e-15, 1 - 1e-15)
    return -np.log(np.where(np.asarray(labels) == 1, probs, 1 - probs)).mean(axis=-1)


def fit_logistic_newton(features, labels, inverse_penalty=1.0):
    """Fit an L2-regularised logistic regression with Newton's method, leaving the first feature unpenalised.

    Return the coefficients and the minimised objective value.
    """
    labels = np.asarray(labels)
    coefficients = np.zeros(features.shape[1])
    penalty = (np.arange(features.shape[1]) > 0) / inverse_penalty
    for _ in range(12):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(penalty)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty * coefficients
        )
    return (
        coefficients,
        len(labels) * mean_log_loss(labels, probs) + penalty @ coefficients**2 / 2,
    )


@contextmanager
def measured(spark):
    """Count the Spark jobs started (``n_jobs``) and file bytes read (``n_bytes``); both are set on exit."""

    def read_counters():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        n_jobs = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
        return np.array([n_jobs, sum(stats.getBytesRead() for stats in fs_stats)])

    before = read_counters()
    metrics = SimpleNamespace()
    yield metrics
    metrics.n_jobs, metrics.n_bytes = read_counters() - before


def rmse(actual, predicted):
    return float(
        np.sqrt(np.mean(np.square(np.asarray(actual) - np.asarray(predicted))))
    )


def weight_grid(n_steps, min_weight=0.0):
    """Return a simplex grid of weights for three models, in ``n_steps`` equal steps above ``min_weight``."""
    grid = (
        np.array(
            [
                (a, b, n_steps - a - b)
                for a in range(n_steps + 1)
                for b in range(n_steps + 1 - a)
            ]
        )
        / n_steps
    )
    return min_weight + (1 - 3 * min_weight) * grid
