"""Predefined ``query(spark, data_dir)`` functions. Each runs one operator on a full table and returns a summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tabwright.llm.decontamination import find_contamination
from tabwright.llm.jaccard_join import SimilarityConfig, find_similar_documents
from tabwright.llm.language import fit_language_model
from tabwright.llm.lm_scoring import score_documents
from tabwright.llm.main_text import extract_main_text, fit_weakly_supervised
from tabwright.llm.mixing import assign_round_robin_weights, mix_sources
from tabwright.llm.secret_scan import GENERIC_DETECTORS, find_secrets
from tabwright.llm.substrings import remove_duplicate_substrings
from tabwright.llm.url_filter import classify_urls
from tabwright.llm.vector_search import top_inner_products

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
URL_RULES_SQL = """
SELECT * FROM (VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
) AS rules(host, path, verdict)
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def normalized_text_hash(text_col: str) -> Column:
    """Return the SHA-256 of the whitespace-normalized text. Null is hashed as an empty string."""
    normalized = trim(regexp_replace(text_col, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return sha2(coalesce(normalized, lit("")), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark 10-gram, and summarize the matched benchmark items."""
    overlaps = find_contamination(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "benchmark"),
        window=10,
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by 20-word substring deduplication, and hash the remaining text."""
    cleaned = remove_duplicate_substrings(
        table(spark, data_dir, "documents"), window=20
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        normalized_text_hash("text").alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents marked ``held_out`` are excluded from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    documents = table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(documents.filter(~col("held_out")))
    return model.identify(documents).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_weakly_supervised(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th embedding, excluding self-matches."""
    embeddings = table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.filter(col("vec_id") % 50 == 0), embeddings, k=5, scale=256
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a data mix the same size as the corpus."""
    documents = table(spark, data_dir, "documents")
    return mix_sources(
        documents,
        assign_round_robin_weights(documents, SOURCE_WEIGHT_CYCLE),
        max_epochs=3,
    ).usage()


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus per-kind counts and a hash of the generic detectors' matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    generic_kinds = [detector.kind for detector in GENERIC_DETECTORS]
    return find_secrets(table(spark, data_dir, "documents"), whole_matches=True).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components (Jaccard threshold 0.9 on 3-word shingles)."""
    return find_similar_documents(
        table(spark, data_dir, "documents"),
        SimilarityConfig(words=3, threshold=0.9),
        count_links=False,
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and hidden Markov models, with 20% ``held_out``."""
    scored = score_documents(
        table(spark, data_dir, "documents"),
        crc32(col("doc_id").cast("string")) % 5 != 1,
    )
    count_exprs = "n_tokens", "n_known", f"{scored.n_tokens}L AS train_tokens"
    score_exprs = "unigram_score AS base_score", "score", "perplexity"
    return scored.rows.selectExpr(
        "doc_id", "NOT learned AS held_out", *count_exprs, *score_exprs
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    return classify_urls(
        table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL)
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN ({URL_RULES_SQL}) r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
