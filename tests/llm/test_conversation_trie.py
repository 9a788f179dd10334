"""Tests for the conversation trie. All chats are synthetic."""

import random

from pyspark.sql.functions import lit

from tabwright.llm import band_rollup
from tabwright.llm.conversation_trie import (
    build_conversation_trie,
    order_turns,
    build_prefix_trie,
)
from tabwright.runtime import create_local_df
from tests.llm.support import sha256, reference_trie_nodes, group_turns_by_conversation

MESSAGES_SCHEMA = "conv_id long, turn int, role string, text string"
EDGE_CASE_ROWS = [
    (None, 0, "user", "of no conversation"),
    *[(-1, None, None, None), (-1, -5, "user", "é" * 100_000), (-1, None, "", "")],
    *[
        (-2, 0, "user", "b"),
        (-2, 0, "user", "a"),
        (-2, 0, "bot", "z"),
        (-2, 0, "user", "b"),
    ],
    *[
        (-3, 1, "bot", "z"),
        (-3, 2, "user", "a"),
        (-4, 0, "user", ":a"),
        (-5, 0, "user:", "a"),
    ],
]


def collect_trie_nodes(trie):
    nodes_df = trie.nodes.join(trie.end_digests(), "node", "left").fillna(
        sha256(""), ["ends_sha256"]
    )
    count_cols = "n_convs", "n_children", "n_leaves", "saved_tokens"
    return sorted(
        map(
            tuple,
            nodes_df.select(
                "conv_id", "depth", "parent_conv_id", *count_cols, "ends_sha256"
            ).collect(),
        )
    )


def make_branching_chats():
    rng, chats = random.Random(6), [["hello"]]
    for _ in range(60):
        base_chat = rng.choice(chats[-4:])
        chats.append(
            base_chat[: max(1, len(base_chat) - rng.randint(0, 2))]
            + rng.choices(["a", "bé", ""], k=2)
        )
    chats += [chats[9]] * 30 + [chats[9][::-1]]
    return [
        (7 * n, 2 * turn, "user", text)
        for n, chat in enumerate(chats)
        for turn, text in enumerate(chat)
    ]


def test_nodes_match_reference_and_reconstruct_conversations(spark, at_any_size):
    rows = make_branching_chats() + EDGE_CASE_ROWS
    conflicting_cols = {
        name: lit("mine")
        for name in ("depth", "message", "size", "node", "row", "place", "is_tied")
    }
    chats_df = (
        create_local_df(spark, rows, MESSAGES_SCHEMA)
        .withColumns(conflicting_cols)
        .repartition(3)
    )
    trie = build_conversation_trie(chats_df, band_height=4)
    sequences = group_turns_by_conversation(rows)
    assert max(map(len, sequences.values())) > 4 * 4
    assert collect_trie_nodes(trie) == reference_trie_nodes(sequences)

    nodes = {row.node: row for row in trie.with_texts(chats_df).collect()}

    def reconstruct_turns(node):
        return (
            (*reconstruct_turns(nodes[node.parent]), (node.role, node.text))
            if node.depth
            else ()
        )

    assert {
        conv_id: reconstruct_turns(nodes[node]) for conv_id, node in trie.ends.collect()
    } == sequences


def test_deep_conversations_need_few_rollup_rounds(spark, monkeypatch):
    original_rollup = band_rollup._rolled_up
    depths = []
    length = 20_000
    monkeypatch.setattr(
        band_rollup,
        "_rolled_up",
        lambda *args: depths.append(args[-1]) or original_rollup(*args),
    )
    chats_df = spark.range(2 * length).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'again' AS text"
    )
    nodes_df = build_conversation_trie(chats_df, band_height=32).nodes.select(
        "depth", "n_convs", "n_leaves", "saved_tokens"
    )
    assert sorted(nodes_df.collect()) == [
        (d, 2, 1, 5 * min(length, length - d + 1)) for d in range(length + 1)
    ]
    assert depths == [20_000, 625, 19]


def test_handles_empty_input_and_conversations_without_turns(spark):
    turns_df = order_turns(create_local_df(spark, [], MESSAGES_SCHEMA))
    assert collect_trie_nodes(build_prefix_trie(turns_df)) == []
    empty_convs_df = create_local_df(spark, [(10,), (9,), (9,), (None,)], "conv_id int")
    assert collect_trie_nodes(build_prefix_trie(turns_df, empty_convs_df)) == [
        (9, 0, None, 2, 0, 1, 0, sha256("9,10"))
    ]
