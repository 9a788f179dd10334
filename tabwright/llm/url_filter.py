"""Allowlist and blocklist filtering of URLs, implemented as an equi-join using only built-in functions.

Each URL is expanded into the few combinations of host suffix and path prefix that could match a rule. The join key is
the first four bytes of their SHA-256. The full digest then confirms each match, and the longest match takes precedence.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode_outer,
    flatten,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tabwright.functions.columns import column, collection_literal, require_choice
from tabwright.operators.joins import LookupTable

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify pages using ``rules``, a table of any size with ``host``, ``path`` and ``verdict`` (allow or block).

    A URL's host follows its first ``://``, with A-Z lower-cased, and its path runs from there to ``?`` or ``#``. A rule
    matches its host and all subdomains if the URL's path starts with the rule's path. The longest rule wins; ties go to
    the longer host, then to block. A null rule path is treated as empty and matches all paths. Rules are ignored if
    they have no host, an unknown verdict, or a non-empty path that does not start with a slash.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``, with one row per distinct id and URL,
    including nulls. If no rule matches, e.g. for a URL that is null or lacks ``://``, the verdict is ``default``. URLs
    are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    require_choice("verdict", default, VERDICTS)
    rule_lookup = LookupTable.of(_hash_rules(rules))
    url = coalesce(col("url"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    urls = pages.select(
        column(id_col).alias("page_id"), column(url_col).cast("string").alias("url")
    )
    urls = urls.withColumns({"host": _lower(host), "path": path})
    expanded = urls.withColumn(
        "expression", explode_outer(_expressions(rule_lookup.frame))
    )
    probes = expanded.withColumn("url_digest", _digest(col("expression"))).withColumn(
        "prefix", _hash_prefix("url_digest")
    )
    joined = rule_lookup.select(
        "prefix", "digest", "rule", "host_length", "verdict"
    ).attach(probes, ["prefix"])
    precedence = struct(length("rule"), "host_length", "verdict", "rule")
    best_match = F.max(when(col("digest") == col("url_digest"), precedence)).alias(
        "winner"
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return (
        joined.groupBy(*urls.columns)
        .agg(best_match)
        .select(*urls.columns, "winner.rule", verdict)
    )


def drop_blocked_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """Return the rows whose URL ``classify_urls`` allows, unchanged and including duplicates."""
    rows = pages.select(
        column(url_col).cast("string").alias("url"), struct("*").alias("row")
    )
    blocked = (
        classify_urls(rows, rules, default, id_col="url")
        .filter(col("verdict") == "block")
        .select("url")
    )
    return LookupTable.of(blocked).attach(rows, ["url"], "left_anti").select("row.*")


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = _lower(col("host"))
    path = coalesce(col("path"), lit(""))
    valid_rules = rules.filter(
        host.rlike(r"^[^/]+\z")
        & path.rlike(r"^(/|\z)")
        & col("verdict").isin(*VERDICTS)
    )
    normalised = valid_rules.select(
        concat(host, path).alias("rule"),
        "verdict",
        length(host).alias("host_length"),
        size(split(host, r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
    )
    return (
        normalised.distinct()
        .withColumn("digest", _digest(col("rule")))
        .withColumn("prefix", _hash_prefix("digest"))
    )


def _expressions(rules: DataFrame) -> Column:
    """Combine each ``host`` suffix with each ``path`` prefix, cut only where a rule ends (usually after a slash)."""
    no_slash_length = when(~col("rule").endswith("/"), col("path_length"))
    rule_stats = rules.agg(
        collect_set("n_labels"),
        collect_set("path_length"),
        collect_set(no_slash_length),
    ).first()
    label_counts, lengths, no_slash_lengths = (
        collection_literal(sorted(values), "array<int>") for values in rule_stats
    )
    host, path = col("host"), col("path")
    suffixes = array_distinct(
        transform(
            label_counts, lambda n: call_function("substring_index", host, lit("."), -n)
        )
    )
    prefixes = transform(
        F.filter(lengths, lambda n: n <= length(path)), lambda n: left(path, n)
    )
    prefixes = F.filter(
        prefixes,
        lambda prefix: prefix.endswith("/")
        | array_contains(no_slash_lengths, length(prefix)),
    )
    return flatten(
        transform(
            prefixes,
            lambda prefix: transform(suffixes, lambda suffix: concat(suffix, prefix)),
        )
    )


def _lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(expression: Column) -> Column:
    return sha2(expression, 256)


def _hash_prefix(digest_col: str) -> Column:
    return conv(substring(digest_col, 1, 2 * PREFIX_BYTES), 16, 10).cast("long")
