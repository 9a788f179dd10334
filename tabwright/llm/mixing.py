"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of randomly ordered documents, repeated for several epochs if needed. A document's virtual finish
time is ``cumulative source words / source target``. Sorting all documents by finish time interleaves the sources so
that the target proportions hold in every contiguous slice of the mixture, not just overall.

Both prefix sums are computed over range partitions, so even a very large source is spread across many tasks. Only ids
and sizes are shuffled until the final join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tabwright.functions.numeric import finite
from tabwright.llm.frames import has_duplicates
from tabwright.llm.words import count_words
from tabwright.operators.joins import LookupTable
from tabwright.operators.ordering import with_prefix_sums, with_row_number
from tabwright.runtime import checkpoint


@dataclass(frozen=True)
class DataMixture:
    documents: DataFrame
    seed: int
    # One row per document and epoch, in mixture order. ``is_taken`` marks the rows selected for the mixture.
    queue: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken`` and ``source``."""
        doc_cols = ["doc_id", "size", "source_size", "target"]
        words_taken = F.sum(when(col("is_taken"), col("size")).otherwise(0)).alias(
            "taken"
        )
        return (
            self.queue.groupBy(*doc_cols, "source", "draw")
            .agg(words_taken)
            .select(*doc_cols, "taken", "source")
        )

    def rows(self) -> DataFrame:
        """Return the selected rows in mixture order, adding or replacing ``position`` and ``epoch`` (0-based)."""
        join_keys = _shuffle_key(self.seed).alias("key"), col("doc_id").alias("id")
        keyed_docs = self.documents.select(*join_keys, struct("*").alias("row"))
        if has_duplicates(keyed_docs, "id"):
            keyed_docs = keyed_docs.dropDuplicates(["key", "id"])
        join_condition = (col("key") == col("draw")) & col("id").eqNullSafe(
            col("doc_id")
        )
        passthrough_cols = [
            name
            for name in self.documents.columns
            if name.lower() not in ("position", "epoch")
        ]
        mixed = self.queue.filter("is_taken").join(keyed_docs, join_condition)
        return mixed.select(
            *(col("row")[name].alias(name) for name in passthrough_cols),
            "position",
            "epoch"
        ).orderBy("position")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataMixture:
    """Mix ``documents`` (``doc_id``, ``source``, ``text``) by ``weights`` (``source``, ``weight``).

    The mixture holds at most ``budget`` words, which defaults to the input word count. Each source's target is its
    weighted share of the budget, capped at ``max_epochs`` times its size; any excess is redistributed to the other
    sources by weight. Each source ends within one document of its target, and the same ``seed`` gives the same mixture
    on any cluster.

    Null is treated as a regular source. Sources without a positive weight are excluded, and multiple weights for a
    source are summed. Null and blank texts have size 0 and are never selected. Rows are deduplicated on all three
    columns, so rows that differ in any of them are distinct documents even if their ids are null or equal. Ties in
    finish time are broken by the shuffle key. Texts are never truncated. Other columns do not affect selection, and
    empty input gives an empty mixture.
    """
    size = count_words(col("text").cast("string")).alias("size")
    sizes = checkpoint(
        documents.select(
            "doc_id", "source", _shuffle_key(seed).alias("draw"), size
        ).distinct()
    )
    if budget is None:
        budget = sizes.agg(F.sum("size")).first()[0] or 0
    targets = LookupTable.of(
        _compute_source_targets(sizes, weights, budget, max_epochs)
    )
    shuffled = with_prefix_sums(
        sizes, ["source"], ["draw", "doc_id"], {"ahead": col("size")}
    )

    start_offset = col("epoch") * col("source_size") + col("ahead")
    is_eligible = (start_offset < col("target")) & (col("size") > 0)
    queue = targets.attach(shuffled, ["source"]).withColumn(
        "epoch", explode(lit(list(range(max_epochs))))
    )
    eligible = queue.filter(is_eligible).withColumn(
        "finish", try_divide(start_offset + col("size"), "target")
    )
    order_cols = ["finish", "draw", "doc_id", "epoch"]
    eligible = with_prefix_sums(
        eligible, [], order_cols, {"position": lit(1), "sent": col("size")}
    )
    eligible = eligible.withColumn("is_taken", col("sent") + col("size") <= budget)
    ineligible = queue.filter(~is_eligible & (col("epoch") == 0)).withColumn(
        "is_taken", lit(False)
    )
    return DataMixture(
        documents, seed, eligible.unionByName(ineligible, allowMissingColumns=True)
    )


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[int]
) -> DataFrame:
    """Assign the weights in ``weight_cycle`` round-robin to the sources, sorted by code point with null last."""
    sources = documents.select(
        "source", col("source").isNull().alias("is_last")
    ).distinct()
    cycle_index = (col("place") - 1) % len(weight_cycle)
    weight = get(lit(list(weight_cycle)), cycle_index.cast("int"))
    return with_row_number(sources, [], ["is_last", "source"]).select(
        "source", weight.alias("weight")
    )


def _shuffle_key(seed: int) -> Column:
    """Return a seeded hash that orders documents randomly and also distinguishes documents with the same id."""
    return xxhash64(lit(seed), "doc_id", "source", "text")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Compute word targets by water-filling: raise the words per unit weight until no more sources reach their cap."""
    combined = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    total_weight = greatest(F.sum(finite("weight")), lit(0.0)).alias("weight")
    sources = checkpoint(
        combined.groupBy("source").agg(
            zeroifnull(F.sum("size")).alias("source_size"), total_weight
        )
    )
    weight = col("weight")
    cap = (col("source_size") * max_epochs).cast("double")
    rate = 0.0
    while math.isfinite(rate):
        is_capped = cap <= weight * rate
        sums = F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        capped_words, uncapped_weight = sources.filter(weight > 0).agg(*sums).first()
        next_rate = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
        if next_rate <= rate:
            break
        rate = next_rate
    target = when(weight > 0, least(cap, weight * rate)).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))
