"""Sparse logistic regression for loan repayment, with one-hot encoded categories, crosses and full loan profiles."""

from pyspark.sql import DataFrame

from tabwright.features.base import FittedStages
from tabwright.features.cleaning import Standardizer
from tabwright.features.derived import CategoryCrosses
from tabwright.features.routing import Router
from tabwright.features.sparse import SparseOneHotEncoder, SparseOneHotModel
from tabwright.models.sparse import fit_sparse_logistic
from tabwright.plans import loan
from tabwright.plans.feature_tables import FeatureTables
from tabwright.runtime import run_concurrently
from tabwright.sources.reports import ReportWriter


def encode_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    output_dir: str,
    inverse_penalty: float = 1.0,
    strict: bool = False,
) -> tuple[DataFrame, int]:
    """Fit on all labelled loans and score the test set.

    Returns each test loan's ``active`` indicators and ``probability``, along with the one-hot vector size.
    Writes the encoded ``train`` and ``test`` tables, the ``indicators`` lookup table, and a ``model`` that scores
    raw loans. With ``strict``, a test category not seen in training raises an error.
    """
    problem = loan.PROBLEM
    writer = ReportWriter(train_df.sparkSession, output_dir)
    encoders = [
        SparseOneHotEncoder(
            [*loan.CATEGORIES, *loan.FEATURE_CROSSES, "profile"], strict=strict
        )
    ]
    encoders.append(Standardizer(loan.MEASURES, fill=0.0))
    stages = [
        loan.build_crosses(),
        CategoryCrosses([loan.CATEGORIES], ["profile"]),
        Router(encoders),
    ]
    tables = FeatureTables.build(stages, problem.labelled(train_df), test_df)
    encoder = tables.fitted.find(SparseOneHotModel)
    encoded_tables = tables.view(
        lambda field: field.name in (encoder.output, *loan.MEASURES), problem
    ).write(output_dir)
    model, _ = run_concurrently(
        writer.spark,
        lambda: fit_sparse_logistic(
            encoded_tables.train, problem, encoder, loan.MEASURES, inverse_penalty
        ),
        lambda: writer.write_table("indicators", encoder.indicators),
    )
    writer.save_model("model", FittedStages([*tables.fitted.stages, model]))
    return (
        model.transform(encoded_tables.test).select(
            problem.id_col, encoder.output, model.output
        ),
        encoder.width,
    )
