import pytest
from tabwright.features.base import fit_stages
from tabwright.features.encoding import (
    OneHotEncoder,
    OrdinalEncoder,
    one_hot_encode_long,
)
from tabwright.features.routing import native_view, numeric_view, get_view_columns
from tabwright.features.target import TargetEncoder
from tabwright.functions.columns import feature_name
from tabwright.plans import exam, loan
from tabwright.queries.data import load
from tests.support import frame, table_with_ids, table, values


def test_one_hot_encoding_is_case_sensitive(spark, tmp_path):
    encoded_df = OneHotEncoder(["c"], drop_original=True).fit_transform(
        table_with_ids(spark, "c string", ["a", "A", None, "z.`"])
    )
    encoded_df.write.parquet(str(tmp_path / "encoded"))
    reloaded_df = spark.read.parquet(str(tmp_path / "encoded")).orderBy("id").drop("id")
    assert [feature_name(field) for field in reloaded_df.schema] == [
        "c_A",
        "c_a",
        "c_z.`",
        "c_nan",
    ]
    assert list(map(tuple, reloaded_df.collect())) == [
        (0, 1, 0, 0),
        (1, 0, 0, 0),
        (0, 0, 0, 1),
        (0, 0, 1, 0),
    ]


@pytest.mark.parametrize(
    ("drop", "expected"),
    [("first", ["a_y", "b_q", "b_r"]), ("if_binary", ["a_y", "b_p", "b_q", "b_r"])],
)
def test_one_hot_encoder_can_drop_first_category(spark, drop, expected):
    df = table(spark, "a string, b string", list("xyy"), list("pqr"))
    assert (
        OneHotEncoder(["a", "b"], drop=drop, drop_original=True)
        .fit_transform(df)
        .columns
        == expected
    )


def test_one_hot_encoder_raises_when_max_features_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 indicator"):
        OneHotEncoder(["c"], max_features=2).fit(table(spark, "c string", list("abc")))


def test_long_format_one_hot_encoding_supports_high_cardinality(spark):
    train_df = spark.range(10_001).selectExpr(
        "string(id) AS wide", "string(NULL) AS empty"
    )
    df = table_with_ids(
        spark, "wide string, empty string", ["10000", "new"], [None, None]
    )
    encoded = frame(
        one_hot_encode_long(train_df, df, ["wide", "empty"], ["id"]), "id", "feature"
    )
    assert (
        encoded.groupby("id")["feature"].agg(["size", "nunique"]).to_numpy().tolist()
        == [[10_002, 10_002]] * 2
    )
    nonzero = encoded.query("indicator == 1")
    assert list(zip(nonzero["id"], nonzero["feature"])) == [
        (0, "empty_nan"),
        (0, "wide_10000"),
        (1, "empty_nan"),
    ]
    with pytest.raises(ValueError, match="wide='new'"):
        one_hot_encode_long(train_df, df, ["wide"], ["id"], strict=True)


@pytest.mark.parametrize("encoder", [OneHotEncoder, OrdinalEncoder])
def test_strict_encoders_report_unseen_categories(spark, encoder):
    model = encoder(["c"], strict=True).fit(table(spark, "c string", ["old"]))
    assert model.transform(table(spark, "c string", ["old"])).count() == 1
    with pytest.raises(ValueError, match="c='Old', c='new'"):
        model.transform(table(spark, "c string", ["old", "new", "Old"]))


def test_target_encoding_of_training_and_new_rows(spark):
    train_df = table_with_ids(spark, "c string, y double", list("aaab"), [1, 0, 1, 0])
    model = TargetEncoder(["c"], "y").fit(train_df)
    assert values(model.transform_training(train_df), "c_target") == [
        0.5,
        0.75,
        0.5,
        0.5,
    ]
    assert values(
        model.transform(table_with_ids(spark, "c string", ["a", "b", "new"])),
        "c_target",
    ) == [0.625, 0.5, 0.5]


def test_exam_view_column_counts(spark):
    cardinalities = {
        "gender": 3,
        "course": 7,
        "internet_access": 2,
        "study_method": 5,
    } | dict.fromkeys(exam.ORDINAL_LEVELS, 3)
    df = spark.range(50).selectExpr(
        "id",
        *[f"double(id) AS {name}" for name in exam.NUMERIC_COLS],
        *[
            f"string(id % {cardinality}) AS {name}"
            for name, cardinality in cardinalities.items()
        ],
    )
    _, features_df = fit_stages(exam.feature_stages(), df)
    assert [
        len(get_view_columns(features_df, view, ["id"]))
        for view in (bool, native_view, numeric_view)
    ] == [50, 30, 43]
