"""Turning chats with tool use into ordered, validated events in canonical JSON. Only built-in functions are used.

An assistant's message holds calls as ``<tool_call>{"id", "name", "arguments", "depends_on"}</tool_call>``, and one of
the role ``tool`` holds results as ``<tool_response>{"id", "content"}</tool_response>``. A conversation is never
gathered in one place: messages are taken apart one by one, and calls meet their results by identifier. Events
without an identifier skip that join, and those of a very common one are salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    array_sort,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    explode,
    forall,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tabwright.llm.json_schema import find_schema_violations
from tabwright.operators.joins import LookupTable
from tabwright.runtime import checkpoint

# Sorting a conversation's events by these columns gives their order. ``tie`` tells apart messages of one turn.
ORDER = ("turn", "tie", "step")

_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_TOOL_RESULT_PATTERN = r"(?s)<tool_response>(.*?)(?:</tool_response>|\z)"
_ROLE_TAGS = {
    "assistant": ("<tool_call>", _TOOL_CALL_PATTERN),
    "tool": ("<tool_response>", _TOOL_RESULT_PATTERN),
}


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """The events of ``messages``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    ``tools`` has each tool's ``name``, and the JSON Schema of its arguments as ``parameters``.

    Returns ``conv_id``, the ``ORDER`` columns, ``type`` (text, tool_call or tool_result), ``call_id``, ``problems`` and
    ``json``, which has sorted keys at every level and no spaces. A message's prose comes first. Its calls follow in
    topological order, as written where that leaves a choice, and each call's result is moved up to right after it.

    Nothing is dropped; faults are named in ``problems``. For a call: ``malformed``, ``duplicate_id`` (not the first of
    its id), ``no_result``, ``cycle`` (on or behind one; placed last), ``unknown_dependency`` (in neither this message
    nor an earlier one), ``unknown_tool``, and the ``json_schema.violations`` of its arguments. For a result:
    ``malformed``, ``no_call`` and ``duplicate_result``, which stay where they were, and ``before_call``.

    Repeated rows count once, and other columns are ignored. Null is a value like any other in ``conv_id``, ``turn``
    (where it sorts first) and ``role``. A null or empty text is a text event with empty content. Texts and arguments
    are read whole, however long or deep, and an empty table gives no events.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    role = col("role").cast("string")
    messages = messages.select(
        "conv_id",
        "turn",
        xxhash64(role, text).alias("tie"),
        role.alias("role"),
        text.alias("text"),
    )
    calls = checkpoint(_parse_calls(_blocks(messages, "assistant")))
    results = checkpoint(_parse_results(_blocks(messages, "tool")))
    first_results = _first_event_per_key(results, "first_result").hint("shuffle_hash")
    links = LookupTable.of(
        _first_event_per_key(calls, "first_call").join(first_results, "key", "full")
    )
    return (
        _text_events(messages)
        .union(_call_events(calls, links, tools))
        .union(_result_events(results, links))
    )


def _blocks(messages: DataFrame, role: str) -> DataFrame:
    tag, pattern = _ROLE_TAGS[role]
    tagged = messages.filter((col("role") == role) & col("text").contains(tag))
    return tagged.select(
        "conv_id",
        "turn",
        "tie",
        regexp_extract_all("text", lit(pattern)).alias("blocks"),
    ).distinct()


def _call_key(call_id: Column) -> Column:
    """Identifies a call among all conversations. Structs compare equal even where their fields are null."""
    return when(call_id.isNotNull(), struct("conv_id", call_id.alias("id"))).alias(
        "key"
    )


def _event_position(step: Column) -> Column:
    return struct("turn", "tie", step.cast("int").alias("step")).alias("place")


def _parse_calls(blocks: DataFrame) -> DataFrame:
    def fields(call: Column) -> Column:
        arguments = try_variant_get(call, "$.arguments", "string")
        return struct(
            try_variant_get(call, "$.id", "string").alias("id"),
            try_variant_get(call, "$.name", "string").alias("name"),
            # Arguments may be an object, or the JSON text of one.
            to_json(try_parse_json(coalesce(arguments, lit("{}")))).alias("arguments"),
            _sorted_distinct(
                try_variant_get(call, "$.depends_on", "array<string>")
            ).alias("depends_on"),
        )

    parsed = blocks.withColumn(
        "calls",
        transform(transform("blocks", lambda block: try_parse_json(block)), fields),
    )
    ranked = posexplode(transform(_topological_order(col("calls")), _call_at)).alias(
        "rank", "call"
    )
    ordered = parsed.select("conv_id", "turn", "tie", ranked)
    return ordered.select(
        "conv_id",
        _call_key(col("call.id")),
        _event_position(2 * col("rank") + 1),
        "call.*",
    )


def _call_at(slot: Column) -> Column:
    call = col("calls")[slot["index"]]
    is_malformed = (
        call["id"].isNull() | call["name"].isNull() | call["arguments"].isNull()
    )
    return struct(
        *[call[name].alias(name) for name in ("id", "name", "arguments", "depends_on")],
        array_except(call["depends_on"], col("calls.id")).alias("earlier_ids"),
        slot["is_blocked"].alias("is_blocked"),
        when(is_malformed, col("blocks")[slot["index"]]).alias("raw"),
    )


def _topological_order(calls: Column) -> Column:
    """Kahn's algorithm on one message's calls: each ``index``, wave by wave, and last those that are ``is_blocked``.

    Dependencies are resolved to indexes once, so a wave takes one pass over the calls and their dependencies.
    """

    def node(call: Column) -> Column:
        found = transform(
            call["depends_on"],
            lambda needed: array_position(calls["id"], needed).cast("int") - 1,
        )
        return struct(
            array_remove(found, -1).alias("needs"), lit(None).cast("int").alias("wave")
        )

    def advance(nodes: Column, wave: Column) -> Column:
        def placed_if_ready(one: Column) -> Column:
            is_ready = forall(
                one["needs"], lambda index: nodes[index]["wave"].isNotNull()
            )
            return one.withField("wave", coalesce(one["wave"], when(is_ready, wave)))

        is_moving = (wave == 0) | exists(nodes, lambda one: one["wave"] == wave - 1)
        return when(is_moving, transform(nodes, placed_if_ready)).otherwise(nodes)

    def slot(one: Column, index: Column) -> Column:
        return struct(
            one["wave"].isNull().alias("is_blocked"),
            one["wave"].alias("wave"),
            index.alias("index"),
        )

    waves = sequence(
        lit(0), size(F.filter(calls["depends_on"], lambda needed: size(needed) > 0))
    )
    return sort_array(
        transform(aggregate(waves, transform(calls, node), advance), slot)
    )


def _parse_results(blocks: DataFrame) -> DataFrame:
    parsed = blocks.select(
        "conv_id", "turn", "tie", posexplode("blocks").alias("rank", "block")
    )
    parsed = parsed.withColumn("result", try_parse_json("block"))
    call_id = try_variant_get("result", "$.id", "string")
    content = to_json(try_variant_get("result", "$.content", "variant")).alias(
        "content"
    )
    raw = when(call_id.isNull(), col("block")).alias("raw")
    return parsed.select(
        "conv_id",
        _call_key(call_id),
        _event_position(col("rank") + 1),
        call_id.alias("id"),
        content,
        raw,
    )


def _first_event_per_key(events: DataFrame, name: str) -> DataFrame:
    """One row per identifier, so that one that is used again and again multiplies no rows."""
    return (
        events.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("place").alias(name))
    )


def _join_links(events: DataFrame, links: LookupTable) -> DataFrame:
    """The events with the ``first_call`` and ``first_result`` of their identifier, if they have one."""
    has_id = col("key").isNotNull()
    return links.attach(events.filter(has_id), ["key"]).unionByName(
        events.filter(~has_id), allowMissingColumns=True
    )


def _text_events(messages: DataFrame) -> DataFrame:
    def without_blocks(role: str) -> Column:
        tag, pattern = _ROLE_TAGS[role]
        prose = btrim(regexp_replace("text", pattern, ""), lit(" \t\r\n"))
        return when((col("role") == role) & col("text").contains(tag), prose)

    stripped = messages.withColumn("prose", coalesce(*map(without_blocks, _ROLE_TAGS)))
    spoken = stripped.filter(~col("prose").eqNullSafe(""))
    spoken = spoken.select(
        "conv_id", "turn", "tie", "role", coalesce("prose", "text").alias("content")
    ).distinct()
    return _build_events(
        spoken,
        "text",
        _event_position(lit(0)),
        array(),
        content=col("content"),
        role=col("role"),
    )


def _call_events(calls: DataFrame, links: LookupTable, tools: DataFrame) -> DataFrame:
    needs = calls.select("conv_id", "place", explode("earlier_ids").alias("needed"))
    needs = needs.select(
        struct("conv_id", "place").alias("call"), _call_key(col("needed"))
    )
    is_met = coalesce(col("first_call") < col("call.place"), lit(False))
    unmet = links.attach(needs, ["key"]).filter(~is_met)
    unmet = unmet.select("call", lit(True).alias("is_unmet"))
    schema = coalesce(F.min("parameters"), lit("{}")).alias("schema")
    schemas = tools.filter(col("name").isNotNull()).groupBy("name").agg(schema)

    linked = _join_links(calls, links).withColumn("call", struct("conv_id", "place"))
    linked = LookupTable.of(schemas).attach(
        linked.join(unmet.distinct(), "call", "left"), ["name"], row_keys=calls
    )
    linked = linked.withColumns(
        {"arguments": try_parse_json("arguments"), "rules": try_parse_json("schema")}
    )
    is_malformed = col("raw").isNotNull()
    faults = _matching_condition_names(
        malformed=is_malformed,
        duplicate_id=col("first_call") != col("place"),
        no_result=~is_malformed & col("first_result").isNull(),
        cycle=col("is_blocked"),
        unknown_dependency=col("is_unmet"),
        unknown_tool=~is_malformed & col("schema").isNull(),
    )
    invalid = when(is_malformed, array()).otherwise(
        find_schema_violations(col("arguments"), col("rules"))
    )
    fields = {
        name: when(~is_malformed, col(name))
        for name in ("arguments", "depends_on", "name")
    }
    problems = concat(faults, invalid)
    return _build_events(
        linked,
        "tool_call",
        col("place"),
        problems,
        **fields,
        id=col("id"),
        raw=col("raw"),
        role=lit("assistant"),
    )


def _result_events(results: DataFrame, links: LookupTable) -> DataFrame:
    call, place = col("first_call"), col("place")
    is_first = col("first_result") == place
    problems = _matching_condition_names(
        malformed=col("raw").isNotNull(),
        no_call=col("raw").isNull() & call.isNull(),
        duplicate_result=~is_first,
        before_call=place["turn"] < call["turn"],
    )
    moved = when(
        is_first & call.isNotNull(), call.withField("step", call["step"] + 1)
    ).otherwise(place)
    fields = {
        "content": try_parse_json("content"),
        "id": col("id"),
        "raw": col("raw"),
        "role": lit("tool"),
    }
    return _build_events(
        _join_links(results, links), "tool_result", moved, problems, **fields
    )


def _build_events(
    rows: DataFrame, kind: str, place: Column, problems: Column, **fields: Column
) -> DataFrame:
    fields["type"] = lit(kind)
    return rows.select(
        "conv_id",
        *[place[name].alias(name) for name in ORDER],
        fields["type"].alias("type"),
        fields.get("id", lit(None).cast("string")).alias("call_id"),
        problems.cast("array<string>").alias("problems"),
        to_json(struct(*[fields[name].alias(name) for name in sorted(fields)])).alias(
            "json"
        ),
    )


def _matching_condition_names(**conditions: Column) -> Column:
    return array_compact(
        array(*[when(holds, name) for name, holds in conditions.items()])
    )


def _sorted_distinct(values: Column) -> Column:
    return array_sort(array_distinct(array_compact(coalesce(values, array()))))
