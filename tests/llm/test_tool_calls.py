"""Tests for tool call linking and JSON Schema validation. All conversations are synthetic."""

import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, parse_json, spark_partition_id

from tabwright.llm.json_schema import APPLICATOR_KEYWORDS, find_schema_violations
from tabwright.llm.tool_calls import ORDER, link_tool_calls
from tabwright.runtime import create_local_df
from tests.llm.support import get_final_plan

MESSAGES = "conv_id long, turn long, role string, text string"
TOOLS = "name string, parameters string"
SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": ["string", "null"]},
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "mode": {"enum": ["fast", 2]},
        "rows": {
            "type": "array",
            "items": {
                "type": "object",
                "required": ["k"],
                "additionalProperties": {"items": {}},
            },
        },
    },
}


def call(call_id, *depends_on, name="find", arguments=None):
    body = {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments or {"q": "x"},
    }
    return f"<tool_call>{json.dumps(body, indent=1)}</tool_call>"


def result(call_id, content="done"):
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


@pytest.fixture(scope="module")
def linked(spark):
    rows = [
        (1, 0, "user", f"Quoting {call('no')}"),
        (
            1,
            1,
            "assistant",
            f"Plan.\n{call('d', 'b', 'c')}{call('c', 'a')}{call('b')}{call('a')}",
        ),
        (1, 2, "tool", result("a") + result("d")),
        (1, 3, "tool", result("c") + result("b")),
        (1, 4, "assistant", call("e", "d")),
        (1, 5, "tool", result("e")),
        (2, 0, "tool", result("early") + result("lost") + "<tool_response>{"),
        (
            2,
            1,
            "assistant",
            call("x", "y")
            + call("y", "x")
            + call("early")
            + call("a", "later")
            + "<tool_call>[1",
        ),
        (
            2,
            2,
            "tool",
            result("x") + result("y") + result("y", "again") + result("later"),
        ),
        (
            2,
            3,
            "assistant",
            call("later", name="other") + call("x", arguments={"n": 1}),
        ),
        (
            3,
            0,
            "assistant",
            call(
                "a", arguments='{"rows": [{"z": 1.50, "k": "\\u00e9\\n"}], "q": null}'
            ),
        ),
        (3, 1, "tool", result("a", {"z": [1, {"b": True, "a": None}], "m": "ü"})),
        (None, None, None, None),
        (None, None, "assistant", call("a")),
        (None, 1, "tool", result("a")),
        (4, 0, "user", "x" * 300_000),
        (4, 0, "user", ""),
    ]
    messages = (
        create_local_df(spark, rows * 2, MESSAGES)
        .withColumns({"calls": lit(1), "json": lit(2)})
        .repartition(3)
    )
    return link_tool_calls(
        messages,
        create_local_df(spark, [("find", json.dumps(SCHEMA)), (None, None)] * 2, TOOLS),
    )


@pytest.fixture(scope="module")
def events(linked):
    by_conversation = {}
    for row in linked.orderBy(*ORDER).collect():
        by_conversation.setdefault(row.conv_id, []).append(row)
    return by_conversation


def test_calls_follow_their_dependencies_and_results_follow_their_calls(events):
    pairs = [
        (event_type, call_id)
        for call_id in "bacde"
        for event_type in ("tool_call", "tool_result")
    ]
    assert [(row.type, row.call_id) for row in events[1]] == [
        ("text", None),
        ("text", None),
        *pairs,
    ]
    assert not any(row.problems for row in events[1])
    assert events[1][1].json == '{"content":"Plan.","role":"assistant","type":"text"}'


def reference_topological_order(dependencies):
    """Topologically sort calls level by level into (call ID, is_blocked) pairs, with calls blocked by a cycle last."""
    ordered, pending = [], dict(dependencies)
    while ready := [
        call_id
        for call_id, depends_on in pending.items()
        if pending.keys().isdisjoint(depends_on)
    ]:
        ordered += ready
        for call_id in ready:
            del pending[call_id]
    return [(call_id, False) for call_id in ordered] + [
        (call_id, True) for call_id in pending
    ]


def test_random_graphs_and_long_chain_are_sorted_by_topological_level(spark):
    rng = random.Random(5)
    graphs = [
        {
            call_id: rng.sample("abcdefghijkl", rng.choice([0, 1, 1, 2]))
            for call_id in rng.sample("abcdefghij", 8)
        }
        for _ in range(60)
    ]
    graphs.append({f"step-{n}": [f"step-{n + 1}"] for n in range(1_500)})
    texts = [
        "".join(call(call_id, *depends_on) for call_id, depends_on in graph.items())
        for graph in graphs
    ]
    messages = create_local_df(
        spark,
        [(conv_id, 0, "assistant", text) for conv_id, text in enumerate(texts)],
        MESSAGES,
    )
    actual = [[] for _ in graphs]
    for row in (
        link_tool_calls(messages, create_local_df(spark, [], TOOLS))
        .orderBy(*ORDER)
        .collect()
    ):
        actual[row.conv_id].append((row.call_id, "cycle" in row.problems))
    assert actual == [reference_topological_order(graph) for graph in graphs]


def test_reports_problems_without_dropping_events(events):
    assert [
        (row.type.removeprefix("tool_"), row.call_id, *row.problems)
        for row in events[2]
    ] == [
        ("result", "lost", "no_call"),
        ("result", None, "malformed"),
        ("call", "early"),
        ("result", "early", "before_call"),
        ("call", "a", "no_result", "unknown_dependency"),
        ("call", None, "malformed"),
        ("call", "x", "cycle"),
        ("result", "x"),
        ("call", "y", "cycle"),
        ("result", "y"),
        ("result", "y", "duplicate_result"),
        ("call", "later", "unknown_tool"),
        ("result", "later", "before_call"),
        ("call", "x", "duplicate_id", "required:$.q"),
    ]


def test_json_is_canonical(events):
    for row in (row for conversation in events.values() for row in conversation):
        assert row.json == json.dumps(
            json.loads(row.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )
    call_event, result_event = (json.loads(row.json) for row in events[3])
    assert call_event["arguments"] == {"q": None, "rows": [{"k": "é\n", "z": 1.5}]}
    assert result_event["content"] == {"m": "ü", "z": [1, {"a": None, "b": True}]}


def test_handles_nulls_ties_and_long_texts(events):
    assert sorted((row.type, row.problems) for row in events[None]) == [
        ("text", []),
        ("tool_call", []),
        ("tool_result", []),
    ]
    assert sorted(len(json.loads(row.json)["content"]) for row in events[4]) == [
        0,
        300_000,
    ]


def test_plan_uses_hash_joins_and_no_python_udfs(linked):
    plan = get_final_plan(linked)
    assert "HashJoin" in plan
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


def test_empty_tables(spark):
    assert (
        link_tool_calls(
            create_local_df(spark, [], MESSAGES), create_local_df(spark, [], TOOLS)
        ).collect()
        == []
    )


def collect_violations(spark, cases):
    cases_df = create_local_df(
        spark, [list(map(json.dumps, case)) for case in cases], "v string, s string"
    )
    return [
        violations
        for (violations,) in cases_df.select(
            find_schema_violations(parse_json("v"), parse_json("s"))
        ).collect()
    ]


def test_schema_violations(spark):
    recursive_schema = {
        "$ref": "#/$defs/a~1b",
        "$defs": {"a/b": {"type": "array", "items": {"$ref": "#"}}},
    }
    nested_array = json.loads("[" * 40 + "1" + "]" * 40)
    cases = [
        ({"q": None, "n": 3.0, "mode": 2, "rows": [{"k": 1}]}, SCHEMA, []),
        (
            {"q": 1, "n": 2.5, "mode": "2"},
            SCHEMA,
            ["enum:$.mode", "type:$.n", "type:$.q"],
        ),
        (
            {"n": 10, "a.b": 0},
            SCHEMA,
            ["range:$.n", "required:$.q", "unexpected:$.a.b"],
        ),
        (
            {"q": "", "n": "3", "rows": [{}, 5]},
            SCHEMA,
            ["required:$.rows[0].k", "type:$.n", "type:$.rows[1]"],
        ),
        ({"q": "", "rows": [{"k": [1]}]}, SCHEMA, []),
        ([], SCHEMA, ["type:$"]),
        (nested_array, recursive_schema, ["type:$" + "[0]" * 40]),
        (0.3, {"multipleOf": 0.1, "title": "t", "format": "x"}, []),
        (
            [1],
            {"contains": {}, "items": [{}]},
            ["unsupported(contains):$", "unsupported(items):$"],
        ),
        ("a", {"pattern": "("}, ["unsupported(pattern):$"]),
        (
            1,
            {"allOf": [{"$ref": "#"}, {"$ref": "#/absent"}, {"$ref": "other.json"}]},
            ["unsupported($ref):$"],
        ),
    ]
    assert collect_violations(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def random_value(rng, depth=3):
    if depth and rng.random() < 0.5:
        children = [random_value(rng, depth - 1) for _ in range(rng.randint(0, 3))]
        return rng.choice([children, dict(zip("abc", children))])
    return rng.choice([None, True, 0, 2, 3, 2.5, "", "ab", "true", "😀b1"])


def random_schema(rng, depth=3):
    bounds = "minimum maximum exclusiveMinimum exclusiveMaximum multipleOf".split()
    bounds += [
        prefix + suffix
        for prefix in ("min", "max")
        for suffix in ("Length", "Items", "Properties")
    ]
    keywords = {
        "const": random_value(rng, 1),
        "enum": [2, "ab", []],
        "pattern": "^.b",
        "uniqueItems": True,
    }
    keywords |= {
        "required": ["b"],
        "type": rng.sample("object array string integer number null".split(), 3),
    }
    schema = dict(
        rng.sample(
            [*keywords.items(), *((name, 2) for name in bounds)], rng.randint(0, 3)
        )
    )
    for name in rng.sample(APPLICATOR_KEYWORDS, rng.randint(0, depth)):
        subschemas = [random_schema(rng, depth - 1) for _ in range(2)]
        schema[name] = (
            dict(zip("ac", subschemas))
            if name == "properties"
            else subschemas if name[-2:] == "Of" else subschemas[0]
        )
    if "prefixItems" in schema:
        schema["prefixItems"] = [schema["prefixItems"]]
    return rng.random() < 0.95 and schema


def reference_violations(value, schema, path="$"):
    if schema is False or schema is None:
        return set() if schema is None else {f"unexpected:{path}"}
    value_type = type(value)
    value_json = json.dumps(value)
    json_types = {
        int: ["number", "integer"],
        float: ["number"],
        str: ["string"],
        list: ["array"],
        dict: ["object"],
    }
    is_number = value_type in (int, float)
    size_suffix = {str: "Length", list: "Items", dict: "Properties"}.get(value_type)

    def count_matching(schemas):
        return sum(not reference_violations(value, subschema) for subschema in schemas)

    checks = {
        "type": lambda names: not {*names} & {*json_types.get(value_type, [value_json])}
        and "type",
        "enum": lambda choices: value_json not in map(json.dumps, choices) and "enum",
        "const": lambda constant: value_json != json.dumps(constant) and "const",
        "pattern": lambda pattern: value_type is str
        and not re.search(pattern, value)
        and "pattern",
        "uniqueItems": lambda _: value_type is list
        and len({*map(json.dumps, value)}) < len(value)
        and "uniqueItems",
        "multipleOf": lambda divisor: is_number and value % divisor and "multipleOf",
        "minimum": lambda bound: is_number and value < bound and "range",
        "maximum": lambda bound: is_number and value > bound and "range",
        "exclusiveMinimum": lambda bound: is_number and value <= bound and "range",
        "exclusiveMaximum": lambda bound: is_number and value >= bound and "range",
        f"min{size_suffix}": lambda bound: len(value) < bound
        and ("length" if value_type is str else "size"),
        f"max{size_suffix}": lambda bound: len(value) > bound
        and ("length" if value_type is str else "size"),
        "anyOf": lambda schemas: count_matching(schemas) == 0 and "anyOf",
        "oneOf": lambda schemas: count_matching(schemas) != 1 and "oneOf",
        "not": lambda subschema: count_matching([subschema]) and "not",
    }
    violations = {
        f"{name}:{path}"
        for key in checks.keys() & schema
        if (name := checks[key](schema[key]))
    }
    nested_cases = [(value, subschema, path) for subschema in schema.get("allOf", [])]
    if value_type is dict:
        violations |= {
            f"required:{path}.{name}"
            for name in schema.get("required", [])
            if name not in value
        }
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties")
        nested_cases += [
            (child, properties.get(name, additional), f"{path}.{name}")
            for name, child in value.items()
        ]
    if value_type is list:
        schemas = schema.get("prefixItems", []) + [schema.get("items")] * len(value)
        nested_cases += [
            (child, schemas[index], f"{path}[{index}]")
            for index, child in enumerate(value)
        ]
    return violations.union(*(reference_violations(*case) for case in nested_cases))


def test_random_values_and_schemas_match_reference_validator(spark):
    rng = random.Random(8)
    cases = [(random_value(rng), random_schema(rng)) for _ in range(1_500)]
    assert collect_violations(spark, cases) == [
        sorted(reference_violations(*case)) for case in cases
    ]


def reference_linked_events(turns, schema):
    """Yield (type, call ID, problems) for each event in a conversation. A turn is a dict of calls or a list of result IDs."""
    calls = [
        (turn, call_id)
        for turn, content in enumerate(turns)
        if isinstance(content, dict)
        for call_id in content
    ]
    results = [
        (turn, *entry)
        for turn, content in enumerate(turns)
        if isinstance(content, list)
        for entry in enumerate(content)
    ]
    first_call_turn = {call_id: turn for turn, call_id in reversed(calls)}
    first_result_pos = {
        call_id: (turn, index) for turn, index, call_id in reversed(results)
    }

    def build_result_event(turn, index, call_id):
        problems = {
            "no_call": call_id not in first_call_turn,
            "duplicate_result": first_result_pos[call_id] != (turn, index),
        }
        problems["before_call"] = turn < first_call_turn.get(call_id, -1)
        return "tool_result", call_id, list(filter(problems.get, problems))

    for turn, content in enumerate(turns):
        if isinstance(content, list):
            turn_results = [(turn, *entry) for entry in enumerate(content)]
            yield from (
                build_result_event(*res)
                for res in turn_results
                if res[2] not in first_call_turn or first_result_pos[res[2]] != res[:2]
            )
            continue
        for call_id, is_blocked in reference_topological_order(
            {call_id: depends_on for call_id, (depends_on, _) in content.items()}
        ):
            depends_on, arguments = content[call_id]
            problems = {
                "duplicate_id": first_call_turn[call_id] < turn,
                "no_result": call_id not in first_result_pos,
                "cycle": is_blocked,
            }
            problems["unknown_dependency"] = any(
                first_call_turn.get(dep_id, turn + 1) > turn for dep_id in depends_on
            )
            yield "tool_call", call_id, [
                *filter(problems.get, problems),
                *sorted(reference_violations(arguments, schema)),
            ]
            if first_call_turn[call_id] == turn and call_id in first_result_pos:
                yield build_result_event(*first_result_pos[call_id], call_id)


def test_random_conversations_match_reference_and_null_call_ids_do_not_skew_partitions(
    spark, as_if_huge
):
    rng = random.Random(9)
    schema = {"additionalProperties": {"maxItems": 1, "not": {"type": ["null"]}}}
    rows = []

    def random_turn():
        call_ids = rng.choices("abcdef", k=rng.randint(1, 3))
        calls = {
            call_id: (rng.sample("abcdef", rng.randint(0, 1)), {"q": random_value(rng)})
            for call_id in call_ids
        }
        return rng.choice([call_ids, calls])

    conversations = [[random_turn() for _ in range(5)] for _ in range(80)]
    for conv_id, turns in enumerate(conversations):
        for turn, content in enumerate(turns):
            is_call = isinstance(content, dict)
            blocks = [
                (
                    call(call_id, *content[call_id][0], arguments=content[call_id][1])
                    if is_call
                    else result(call_id)
                )
                for call_id in content
            ]
            rows.append(
                (conv_id, turn, "assistant" if is_call else "tool", "".join(blocks))
            )
    rows += [(-1, turn, "assistant", call(None)) for turn in range(900)]
    tools = create_local_df(spark, [("find", json.dumps(schema))], TOOLS)
    linked = link_tool_calls(create_local_df(spark, rows, MESSAGES), tools)
    events = sorted(linked.withColumn("task", spark_partition_id()).collect())
    for conv_id, turns in enumerate(conversations):
        actual = [
            (row.type, row.call_id, row.problems)
            for row in events
            if row.conv_id == conv_id
        ]
        assert actual == list(reference_linked_events(turns, schema))
    assert (
        max(Counter(row.task for row in events if row.conv_id == -1).values())
        < 0.6 * 900
    )


def test_results_with_null_ids_stay_in_their_partitions(spark, as_if_huge):
    rows = [(1, turn, "tool", result(None)) for turn in range(200)] + [
        (1, 200, "tool", result("a"))
    ]
    linked = link_tool_calls(
        create_local_df(spark, rows, MESSAGES), create_local_df(spark, [], TOOLS)
    )
    events = linked.select("call_id", spark_partition_id().alias("task")).collect()
    partition_counts = Counter(row.task for row in events if row.call_id is None)
    assert (partition_counts.total(), len(partition_counts)) == (200, 8)
    assert [row.task in partition_counts for row in events if row.call_id] == [False]
