"""Prefix trie over conversations, for finding shared prefixes and measuring the savings from deduplicating them.

Long conversations are never collected into a single task, and nothing iterates level by level. Each node is keyed by a
128-bit running sum over the digests of its turns, and subtree totals are computed by ``band_rollup``.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftrightunsigned,
    sort_array,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tabwright.llm.band_rollup import compute_subtree_sums
from tabwright.operators.joins import LookupTable
from tabwright.operators.ordering import (
    preceding_rows_window,
    with_prefix_sums,
    with_row_number,
)
from tabwright.runtime import checkpoint

BAND_HEIGHT = 16
# Conversation ID lists are serialized in chunks of this many IDs.
PIECE_IDS = 10_000
# Conversations with more turns than this are range-partitioned instead of processed in a single window partition.
WINDOW_TURNS = 10_000

_HASH_LANES = 4


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row per distinct prefix in ``nodes``, and the terminal ``node`` of each ``conv_id`` in ``ends``.

    Each node has its key ``node``, its ``parent`` key, its ``depth``, and the ``message`` digest and ``size`` of its
    last turn. ``n_convs`` counts the conversations with that prefix, ``conv_id`` is their smallest ID, and
    ``parent_conv_id`` is the parent's ``conv_id``. ``n_children`` counts direct children. Over the subtree, including
    the node itself, ``n_leaves`` counts the leaves and ``saved_tokens`` sums ``(n_convs - 1) * size``.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_texts(self, conversations: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn. With ``ends``, this can rebuild the input."""
        messages = (
            _normalize_messages(conversations)
            .select("message", "role", "text")
            .dropDuplicates(["message"])
        )
        return LookupTable.of(messages).attach(self.nodes, ["message"])

    def end_digests(self) -> DataFrame:
        """Return ``ends_sha256`` per terminal ``node``: the SHA-256 of its sorted, comma-separated conversation IDs.

        No task holds more than ``PIECE_IDS`` of a node's IDs at a time.
        """
        hot_nodes = LookupTable.of(
            self.ends.groupBy("node")
            .count()
            .filter(col("count") > PIECE_IDS)
            .select("node")
        )
        regular_ends = hot_nodes.attach(self.ends, ["node"], "left_anti")
        digests = regular_ends.groupBy("node").agg(
            sha2(_collect_sorted_ids(), 256).alias("ends_sha256")
        )
        if hot_nodes.is_empty:
            return digests
        return digests.union(
            _compute_streaming_digests(
                hot_nodes.attach(self.ends, ["node"], "left_semi")
            )
        )


def build_conversation_trie(
    conversations: DataFrame, band_height: int = BAND_HEIGHT
) -> PrefixTrie:
    """Build the trie from columns ``conv_id`` (integer), ``turn``, ``role`` and ``text``. Other columns are ignored.

    Two turns are equal if their role and text match, treating null as empty. A turn's size is the UTF-8 byte length of
    its text. Turns are ordered by ``turn`` (nulls first), then role and text; duplicate rows count as repeated turns.
    Rows with a null ``conv_id`` are dropped. Texts and conversations may be of any length. Empty input produces no
    nodes; otherwise there is a single root at depth 0, with no parent or message.
    """
    return build_prefix_trie(order_turns(conversations), band_height=band_height)


def order_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``message`` digest of its role and text, and ``size``.

    Text is shuffled only when needed to break ties between different messages with the same ``turn``.
    """
    messages = _normalize_messages(conversations).withColumn(
        "row", monotonically_increasing_id()
    )
    turns = checkpoint(messages.drop("role", "text"))
    order = ["turn", "row"]
    turn_keys = ["conv_id", "turn"]
    is_tied = (F.min(xxhash64("message")) != F.max(xxhash64("message"))).alias(
        "is_tied"
    )
    ties = LookupTable.of(turns.groupBy(*turn_keys).agg(is_tied).filter("is_tied"))
    if not ties.is_empty:
        flagged = ties.attach(messages, turn_keys, row_keys=turns)
        turns = checkpoint(
            flagged.withColumns(
                {name: when(col("is_tied"), col(name)) for name in ("role", "text")}
            )
        )
        order = ["turn", "role", "text", "row"]
    return assign_turn_depths(turns, order)


def assign_turn_depths(turns: DataFrame, order: Sequence[str]) -> DataFrame:
    """Assign depths by ``order``, which must be unique within a conversation. Returns the ``order_turns`` schema."""
    numbered = _with_prefix_sums(turns, order, {"n_before": lit(1)})
    return checkpoint(
        numbered.selectExpr("conv_id", "n_before + 1 AS depth", "message", "size")
    )


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, band_height: int = BAND_HEIGHT
) -> PrefixTrie:
    """Build the trie from the output of ``order_turns``. ``conv_ids`` can add conversations that have no turns."""
    lanes = {
        f"lane_{n}": shiftrightunsigned(xxhash64(lit(n), "depth", "message"), 32)
        for n in range(_HASH_LANES)
    }
    parent = _node_key(map(col, lanes))
    node = _node_key(col(name) + turn_hash for name, turn_hash in lanes.items())
    steps = _with_prefix_sums(turns, ["depth"], lanes)
    steps = checkpoint(
        steps.select(
            "conv_id",
            "depth",
            "message",
            "size",
            parent.alias("parent"),
            node.alias("node"),
        )
    )

    root_cols = {
        "depth": lit(0).cast("long"),
        "node": _node_key([lit(0)] * _HASH_LANES),
    }
    conv_nodes = steps.select("conv_id", *root_cols)
    if conv_ids is not None:
        conv_nodes = conv_nodes.union(
            conv_ids.select(col("conv_id").cast("long")).dropna().withColumns(root_cols)
        )
    ends = checkpoint(
        conv_nodes.groupBy("conv_id").agg(max_by("node", "depth").alias("node"))
    )
    conv_aggs = F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    root = (
        ends.withColumns(root_cols | {"size": lit(0)})
        .groupBy(*root_cols, "size")
        .agg(*conv_aggs)
    )
    nodes = steps.groupBy("node", "parent", "depth", "message", "size").agg(*conv_aggs)
    nodes = checkpoint(nodes.unionByName(root, allowMissingColumns=True))

    parents = LookupTable.in_place(
        nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    nodes = checkpoint(
        parents.attach(nodes, ["parent"])
        .join(child_counts, "node", "left")
        .fillna(0, ["n_children"])
    )
    value_exprs = (
        "bigint(n_children = 0) AS n_leaves",
        "(n_convs - 1) * size AS saved_tokens",
    )
    node_values = nodes.selectExpr("conv_id AS path", "depth", "node", *value_exprs)
    totals = compute_subtree_sums(
        steps.withColumnRenamed("conv_id", "path"), node_values, band_height
    )
    return PrefixTrie(nodes.join(totals, "node"), ends)


def _with_prefix_sums(
    turns: DataFrame, order: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add each named sum over the conversation's preceding turns. Only long conversations need a second shuffle."""
    long_convs = LookupTable.of(
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > WINDOW_TURNS)
        .select("conv_id")
    )
    window_sums = {
        name: zeroifnull(F.sum(column).over(preceding_rows_window(["conv_id"], order)))
        for name, column in sums.items()
    }
    if long_convs.is_empty:
        return turns.withColumns(window_sums)
    short_conv_turns, long_conv_turns = (
        long_convs.attach(turns, ["conv_id"], how) for how in ("left_anti", "left_semi")
    )
    return short_conv_turns.withColumns(window_sums).unionByName(
        with_prefix_sums(long_conv_turns, ["conv_id"], order, sums)
    )


def _normalize_messages(conversations: DataFrame) -> DataFrame:
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = sha2(concat_ws(":", octet_length(role), role, text), 256)
    return conversations.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        unhex(substring(digest, 1, 32)).alias("message"),
        octet_length(text).cast("long").alias("size"),
    )


def _node_key(sums: Iterable[Column]) -> Column:
    return unhex(md5(concat_ws(",", *sums)))


def _collect_sorted_ids() -> Column:
    return array_join(sort_array(collect_list("conv_id")), ",").cast("binary")


def _compute_streaming_digests(ends: DataFrame) -> DataFrame:
    """Hash each node's IDs one chunk at a time. Sorting and serialization run in parallel; only hashing is sequential."""

    def hash_chunks(
        chunks: Iterable[tuple[bytes, bytes]],
    ) -> Iterator[tuple[bytes, str]]:
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256(next(node_chunks)[1])
            for _, chunk in node_chunks:
                digest.update(b"," + chunk)
            yield node, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for rows in batched(hash_chunks(chunks), 10_000):
            yield pa.record_batch(list(map(list, zip(*rows))), ["node", "ends_sha256"])

    numbered = with_row_number(ends, ["node"], ["conv_id"]).withColumn(
        "piece", expr(f"place DIV {PIECE_IDS}")
    )
    chunks = numbered.groupBy("node", "piece").agg(_collect_sorted_ids().alias("ids"))
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
    return sorted_chunks.mapInArrow(hash_partition, "node binary, ends_sha256 string")
