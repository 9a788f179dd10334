"""Training corpus pipeline: language filtering, near-deduplication, decontamination, secret redaction and mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. Texts are never truncated, and empty input produces empty output. Extra columns are passed
through regardless of name, except for the two that the last stage sets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tabwright.llm.decontamination import drop_contaminated
from tabwright.llm.frames import make_temp_column_name
from tabwright.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tabwright.llm.language import fit_language_model
from tabwright.llm.mixing import assign_round_robin_weights, mix_sources
from tabwright.llm.queries import SOURCE_WEIGHT_CYCLE, table
from tabwright.llm.secret_scan import redact_secrets
from tabwright.runtime import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the documents' language labels and drop documents that match no known language.

    Filtering depends only on a row's full text, which must compress about as well as held-out texts in its language.
    Texts that are null or contain no letters are dropped. Null labels and ids are allowed.
    """
    return fit_language_model(docs, calibrate=True).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact or near duplicates.

    Identical rows are kept at most once. Rows with no id or no words are never matched to other documents.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Rows are checked independently. Null and empty texts are kept.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"), window=10)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``, if present, where redaction changes the text length.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    length = F.length("text").cast("long")
    old_length_col = make_temp_column_name(docs, "length")
    n_chars = when(length != col(old_length_col), length).otherwise(col("n_chars"))
    return (
        redact_secrets(docs.withColumn(old_length_col, length))
        .withColumn("n_chars", n_chars)
        .drop(old_length_col)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources into training order, using each document for at most three epochs.

    Adds or replaces ``position`` and ``epoch``. Null is treated as its own source, duplicate rows count once, and
    documents with no words are dropped.
    """
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHT_CYCLE), max_epochs=3
    ).rows()


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared scratch directory."""
    docs = table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
