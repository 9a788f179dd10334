"""Loan scoring service: apply a saved feature pipeline and classifier to a stream of loans."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabwright.models.settings import BoostedTrees
from tabwright.models.training import ModelSpec, train
from tabwright.plans import loan
from tabwright.sources.reports import ReportWriter
from tabwright.streaming.scoring import ScoreTable

MODEL_ENTRY = "model"


def has_saved_model(writer: ReportWriter) -> bool:
    return bool(writer.entry(MODEL_ENTRY).versions())


def train_and_save_model(
    df: DataFrame, writer: ReportWriter, settings: BoostedTrees = BoostedTrees()
) -> None:
    """Fit the feature stages and a classifier on all labelled loans, and save them as one pipeline model."""
    stages = [*loan.feature_stages(), loan.matrix_encoder(["ordinal"])]
    specs = {"probability": ModelSpec(settings, loan.VIEWS["ordinal"])}
    writer.save_model(
        MODEL_ENTRY,
        train(loan.PROBLEM.labelled(df), loan.PROBLEM, stages, specs).pipeline,
    )


def score_stream(
    stream_df: DataFrame, writer: ReportWriter, trigger_interval: str | None = None
) -> StreamingQuery:
    """Score a stream of loans with the latest saved model, writing to the ``ScoreTable`` in the same directory."""
    return ScoreTable(writer.spark, writer.path).follow(
        stream_df, writer.load_model(MODEL_ENTRY), trigger_interval
    )
