"""Parse JSON parameter files and store the latest valid hyperparameters for each experiment and model."""

import json
import math
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tabwright.functions.numeric import finite
from tabwright.problem import Task
from tabwright.runtime import (
    checkpoint,
    create_local_df,
    new_scratch_path,
    run_concurrently,
)
from tabwright.sources.stored import MergeOnReadTable, AppendOnlyTable

PARAMETER_SAVES_SCHEMA = "save_id bigint, experiment string, json_text string"
TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


class SavedModelParameters(NamedTuple):
    name: str
    save_id: int
    parameters: dict[str, float | str | None]


def read_parameter_saves(spark: SparkSession, path: str, experiment: str) -> DataFrame:
    """Read the JSON parameter files under ``path`` as one save record per file, tagged with ``experiment``."""
    files_df = spark.read.text(path, wholetext=True)
    save_id = xxhash64("_metadata.file_path", "value")
    return files_df.select(
        save_id.alias("save_id"),
        lit(experiment).alias("experiment"),
        col("value").alias("json_text"),
    )


def _canonicalize_json(json_text: Column) -> Column:
    """Deduplicate JSON keys, keeping the last value. Returns null unless the text is a single valid JSON document.

    Spark's built-in parser rejects duplicate keys and ignores trailing content after a document.
    """

    def parse_number(literal: str) -> float | None:
        return float(literal) if math.isfinite(float(literal)) else None

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def canonicalize(text: str | None) -> bytes | None:
        try:
            document = json.loads(
                text or "",
                parse_int=parse_number,
                parse_float=parse_number,
                parse_constant=reject_constant,
            )
            return json.dumps(document, ensure_ascii=False).encode(errors="replace")
        except (ValueError, RecursionError):
            return None

    @arrow_udf("string")
    def canonicalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(canonicalize, texts.to_pylist()), pa.string())

    return canonicalize_batch(json_text)


def _get_variant_field(
    document: Column, path: str, data_type: str = "variant"
) -> Column:
    return try_variant_get(document, path, data_type)


def _variant_to_double(value: Column) -> Column:
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        finite(_get_variant_field(value, "$", "double")),
    )


def _variant_to_string(value: Column) -> Column:
    return when(
        schema_of_variant(value) == "STRING", _get_variant_field(value, "$", "string")
    )


def _parse_saves(saves_df: DataFrame, canonical_json: Column) -> DataFrame:
    """Add each save's timestamp, task type, trial count and ``models``, plus a rejection ``reason`` if invalid."""
    document = col("document")
    map_type = "map<string, variant>"
    timestamp_str = _variant_to_string(_get_variant_field(document, "$.timestamp"))
    cv_scores = _get_variant_field(document, "$.additional_info.cv_scores", map_type)

    def parse_parameter(entry: Column) -> Column:
        value = entry["value"]
        return struct(
            entry["key"].alias("parameter_name"),
            _variant_to_double(value).alias("number_value"),
            _variant_to_string(value).alias("text_value"),
        )

    def parse_model(entry: Column) -> Column:
        return struct(
            entry["key"].alias("model"),
            transform(
                map_entries(_get_variant_field(entry["value"], "$", map_type)),
                parse_parameter,
            ).alias("parameters"),
            _variant_to_double(
                _get_variant_field(cv_scores[entry["key"]], "$.mean")
            ).alias("cv_score"),
        )

    reason = (
        when(_get_variant_field(document, "$", map_type).isNull(), "malformed_json")
        .when(col("saved_at").isNull(), "bad_timestamp")
        .when(
            col("models").isNull()
            | exists("models", lambda entry: entry["parameters"].isNull()),
            "bad_hyperparameters",
        )
    )
    parsed_cols = {
        "saved_at": when(
            timestamp_str.rlike(_TIMESTAMP_PATTERN),
            timestamp_str.try_cast("timestamp_ntz"),
        ),
        "task_type": _variant_to_string(_get_variant_field(document, "$.task_type")),
        "n_trials": _variant_to_double(
            _get_variant_field(document, "$.additional_info.n_trials")
        ).try_cast("int"),
        "models": transform(
            map_entries(_get_variant_field(document, "$.hyperparameters", map_type)),
            parse_model,
        ),
    }
    return (
        saves_df.withColumn("document", try_parse_json(canonical_json))
        .withColumns(parsed_cols)
        .withColumn("reason", reason)
        .drop("document")
    )


def _explode_models(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.select(
        "experiment", "save_id", "saved_at", "task_type", "n_trials", inline("models")
    )


class ParameterStore:
    """Stores the latest valid save for each experiment and model, breaking ties by the highest ``save_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.latest = MergeOnReadTable(
            spark, f"{path}/latest", ["experiment", "model"], ["saved_at", "save_id"]
        )
        self.rejected = AppendOnlyTable(spark, f"{path}/rejected")

    def merge(self, saves_df: DataFrame) -> None:
        """Upsert valid parameter files and quarantine invalid ones with their rejection reason."""
        parsed_df = checkpoint(
            _parse_saves(saves_df, _canonicalize_json(col("json_text")))
        )
        invalid_df = (
            parsed_df.filter("reason IS NOT NULL")
            .select(*saves_df.columns, "reason")
            .distinct()
        )
        run_concurrently(
            self.spark,
            lambda: self.latest.merge(
                _explode_models(parsed_df.filter("reason IS NULL"))
            ),
            lambda: self.rejected.append_new(invalid_df, ["save_id"]),
        )

    def parameters(self) -> DataFrame:
        """Return one row per current parameter, with JSON numbers in ``number_value`` and strings in ``text_value``."""
        return self.latest.read().select(
            "experiment",
            "model",
            inline("parameters"),
            "save_id",
            "saved_at",
            "cv_score",
        )

    def save(
        self,
        experiment: str,
        task: Task,
        parameters: Mapping[str, Mapping[str, Any]],
        cv_scores: Mapping[str, float | None],
        n_trials: int | None = None,
    ) -> None:
        """Save each model's parameters with the current timestamp."""
        save_id = round(datetime.now(UTC).timestamp() * 1e6)
        json_text = serialize_parameters(task, parameters, cv_scores, n_trials)
        saves_df = create_local_df(
            self.spark, [(save_id, experiment, json_text)], PARAMETER_SAVES_SCHEMA
        )
        self.latest.merge(_explode_models(_parse_saves(saves_df, col("json_text"))))

    def load(
        self, experiment: str, model_names: list[str]
    ) -> dict[str, dict[str, float | str | None]]:
        """Return the saved parameters for the given models, omitting models that have no save."""
        return {
            saved.name: saved.parameters
            for saved in self.saved_models(experiment)
            if saved.name in model_names
        }

    def saved_models(self, experiment: str) -> list[SavedModelParameters]:
        """Return the experiment's saved models, sorted by name."""
        rows = (
            self.latest.read().filter(col("experiment") == experiment).collect()
            if self.latest.exists()
            else []
        )

        def extract_parameters(row: Row) -> dict[str, float | str | None]:
            return {
                name: text if number is None else number
                for name, number, text in row.parameters
            }

        return sorted(
            SavedModelParameters(row.model, row.save_id, extract_parameters(row))
            for row in rows
        )


def serialize_parameters(
    task: Task,
    parameters: Mapping[str, Mapping[str, Any]],
    cv_scores: Mapping[str, float | None],
    n_trials: int | None = None,
) -> str:
    """Serialize each model's parameters and cross-validation score to JSON, with the current timestamp."""
    document = {
        "task_type": task,
        "timestamp": datetime.now(UTC).strftime(TIMESTAMP_FORMAT),
        "hyperparameters": {
            model: {
                name: int(value) if isinstance(value, bool) else value
                for name, value in model_params.items()
            }
            for model, model_params in parameters.items()
        },
        "additional_info": {
            "n_trials": n_trials,
            "cv_scores": {model: {"mean": score} for model, score in cv_scores.items()},
        },
    }
    return json.dumps(document, indent=2)


def get_latest_model_parameters(
    saves_df: DataFrame, experiment: str
) -> list[SavedModelParameters]:
    """Return the latest valid parameters for each model in the experiment."""
    store = ParameterStore(
        saves_df.sparkSession, new_scratch_path(saves_df.sparkSession, "parameters")
    )
    store.merge(saves_df.filter(col("experiment") == experiment))
    return store.saved_models(experiment)


def read_parameter_file(spark: SparkSession, path: str) -> list[SavedModelParameters]:
    """Read each model's parameters from a JSON file. Raises ``ValueError`` if it is invalid or lists no models."""
    models = get_latest_model_parameters(
        read_parameter_saves(spark, path, "file"), "file"
    )
    if not models:
        raise ValueError(f"{path} is no valid parameter file, or names no model")
    return models
