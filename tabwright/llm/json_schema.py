"""JSON Schema validation for values and schemas stored in variant columns, using only built-in Spark functions.

One fold traverses (value, schema) pairs top-down, one level at a time. A second propagates failures bottom-up and
evaluates ``anyOf``, ``oneOf`` and ``not``. The same expression therefore handles any nesting depth, including recursive
schemas.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    array_sort,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    format_string,
    get,
    length,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    replace,
    rint,
    schema_of_variant,
    sequence,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    try_reflect,
    try_variant_get,
    when,
    zeroifnull,
)

from tabwright.functions.columns import collection_literal

# Maps the Spark type of a parsed value to its JSON type.
JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
# Keywords that impose no constraints under the JSON Schema specification.
ANNOTATION_KEYWORDS = """
    $schema $id $comment $defs definitions title description default examples format deprecated readOnly writeOnly
""".split()
# Keywords that apply subschemas to the value or to its children.
APPLICATOR_KEYWORDS = (
    "properties additionalProperties items prefixItems allOf anyOf oneOf not".split()
)

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
# A check's ``role`` is the keyword that evaluates its result, or ``_REQUIRED_ROLE`` if a failure also fails its ``parent``.
_REQUIRED_ROLE = "allOf"
_FAILURES_SCHEMA = "array<struct<parent: int, role: string, problems: array<string>>>"
_LEVELS_SCHEMA = "array<array<struct<parent: int, role: string, problems: array<string>, path: string, roles: array<string>>>>"


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Validate ``value`` against ``schema`` and return a sorted array of violations such as ``type:$.limit``.

    A null schema accepts any value. Each violation gives the failing keyword and its JSON path, except that numeric
    bounds are reported as ``range``, string bounds as ``length``, array and object bounds as ``size``, and the
    ``false`` schema as ``unexpected``. Nothing is silently ignored: an unknown keyword, an invalid pattern, or a
    ``$ref`` that is circular or does not resolve within the schema is reported as unsupported, for example
    ``unsupported(contains):$.tags``.
    """

    def evaluate_level(state: Column, _: Column) -> Column:
        def build_next_state(results: Column) -> Column:
            child_checks = transform(
                results["further"],
                lambda children, index: transform(children, _make_parent_setter(index)),
            )
            return _build_struct(
                open=flatten(child_checks),
                levels=concat(array(results["outcome"]), state["levels"]),
            )

        results = transform(state["open"], lambda check: _evaluate_check(check, schema))
        return when(size(state["open"]) == 0, state).otherwise(
            _bind_once(results, build_next_state)
        )

    # Upper bound on traversal depth: at worst, a path visits every applicator of the schema at every level of the value.
    max_depth = (1 + _count_matches(value, r"[\[{]")) * (
        1 + _count_matches(schema, r'(\$ref|Of|not)"')
    )
    initial_state = _build_struct(
        open=array(_build_check(value, schema, lit("$"))),
        levels=array().cast(_LEVELS_SCHEMA),
    )
    levels = aggregate(sequence(lit(1), max_depth), initial_state, evaluate_level)[
        "levels"
    ]
    return array_sort(
        flatten(
            aggregate(levels, array().cast(_FAILURES_SCHEMA), _propagate_failures)[
                "problems"
            ]
        )
    )


def _build_check(
    value: Column,
    schema: Column,
    path: Column,
    role: str = _REQUIRED_ROLE,
    refs: Column | None = None,
) -> Column:
    """Build a pending check. ``refs`` lists the references already followed for this value, for cycle detection."""
    refs = array().cast("array<string>") if refs is None else refs
    return _build_struct(
        value=value, schema=schema, path=path, role=lit(role), refs=refs, parent=lit(0)
    )


def _make_parent_setter(index: Column) -> Callable[[Column], Column]:
    return lambda check: check.withField("parent", index)


def _evaluate_check(check: Column, root_schema: Column) -> Column:
    """Return the result of a schema's own keywords as ``outcome`` and its child checks as ``further``."""
    value, path = check["value"], check["path"]
    ref = try_variant_get(check["schema"], "$['$ref']", "string")
    spark_type = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    context = _build_struct(
        rules=coalesce(check["schema"].try_cast(_OBJECT), create_map().cast(_OBJECT)),
        kind=try_element_at(
            collection_literal(JSON_TYPES, "map<string, string>"), spark_type
        ),
        members=value.try_cast(_OBJECT),
        elements=value.try_cast(_ARRAY),
        target=when(
            ~array_contains(check["refs"], ref), _resolve_ref(ref, root_schema)
        ),
        refs=array_compact(array_append(check["refs"], ref)),
    )

    def evaluate_keywords(context: Column) -> Column:
        error_codes = map_values(
            transform_values(
                context["rules"],
                lambda keyword, argument: _check_keyword(
                    keyword, argument, value, context
                ),
            )
        )
        error_codes = array_compact(
            array_append(
                error_codes, when(~check["schema"].try_cast("boolean"), "unexpected")
            )
        )
        missing_properties = array_except(
            _get_rule(context, "required").try_cast("array<string>"),
            map_keys(context["members"]),
        )
        violations = _concat_arrays(
            transform(error_codes, lambda error_code: concat_ws(":", error_code, path)),
            transform(
                missing_properties,
                lambda name: format_string("required:%s.%s", path, name),
            ),
        )

        def build_result(child_checks: Column) -> Column:
            roles = array_remove(child_checks["role"], _REQUIRED_ROLE)
            outcome = _build_struct(
                parent=check["parent"],
                role=check["role"],
                problems=violations,
                path=path,
                roles=roles,
            )
            return _build_struct(outcome=outcome, further=child_checks)

        return _bind_once(_build_child_checks(value, path, context), build_result)

    return _bind_once(context, evaluate_keywords)


def _check_keyword(
    keyword: Column, argument: Column, value: Column, context: Column
) -> Column:
    """Validate the value against one keyword and return the error code, or null if it passes."""
    json_type = context["kind"]
    elements = context["elements"]
    bound = argument.try_cast("double")
    number = when(json_type == "number", value.try_cast("double"))
    text = when(json_type == "string", value.try_cast("string"))
    json_types = array_compact(array(json_type, when(number % 1 == 0, "integer")))
    pattern = argument.try_cast("string")
    quotient = try_divide(number, bound)
    as_json = lambda item: to_json(item)
    failure_conditions = {
        "type": ~arrays_overlap(
            coalesce(argument.try_cast("array<string>"), array(pattern)), json_types
        ),
        "enum": ~array_contains(
            transform(argument.try_cast(_ARRAY), as_json), as_json(value)
        ),
        "const": as_json(argument) != as_json(value),
        "pattern": ~regexp_like(text, pattern),
        "multipleOf": F.abs(quotient - rint(quotient)) > 1e-15 * F.abs(quotient),
        "uniqueItems": argument.try_cast("boolean")
        & (
            array_size(array_distinct(transform(elements, as_json)))
            < array_size(elements)
        ),
    }
    n_properties = array_size(map_keys(context["members"]))
    out_of_bounds = {
        "range": {
            "minimum": number < bound,
            "maximum": number > bound,
            "exclusiveMinimum": number <= bound,
            "exclusiveMaximum": number >= bound,
        },
        "length": {
            "minLength": length(text) < bound,
            "maxLength": length(text) > bound,
        },
        "size": {
            "minItems": array_size(elements) < bound,
            "maxItems": array_size(elements) > bound,
            "minProperties": n_properties < bound,
            "maxProperties": n_properties > bound,
        },
    }
    unsupported = format_string("unsupported(%s)", keyword)
    is_invalid_pattern = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), pattern
    ).isNull()
    failure = (
        when(keyword == "$ref", when(context["target"].isNull(), unsupported))
        .when((keyword == "pattern") & is_invalid_pattern, unsupported)
        .when((keyword == "items") & argument.try_cast(_ARRAY).isNotNull(), unsupported)
        .when(
            keyword.isin(*ANNOTATION_KEYWORDS, *APPLICATOR_KEYWORDS, "required"), None
        )
    )
    for error_code, conditions in (
        {name: {name: is_violated} for name, is_violated in failure_conditions.items()}
        | out_of_bounds
    ).items():
        for keyword_name, is_violated in conditions.items():
            failure = failure.when(
                keyword == keyword_name, when(is_violated, error_code)
            )
    return failure.otherwise(unsupported)


def _build_child_checks(value: Column, path: Column, context: Column) -> Column:
    def build_property_check(entry: Column) -> Column:
        declared_schema = try_element_at(
            _get_rule(context, "properties").try_cast(_OBJECT), entry["key"]
        )
        schema = coalesce(declared_schema, _get_rule(context, "additionalProperties"))
        return _build_check(entry["value"], schema, concat_ws(".", path, entry["key"]))

    def build_item_check(item: Column, index: Column) -> Column:
        schema = coalesce(
            get(_get_rule(context, "prefixItems").try_cast(_ARRAY), index),
            _get_rule(context, "items"),
        )
        return _build_check(item, schema, format_string("%s[%d]", path, index))

    def build_subschema_checks(schemas: Column, role: str) -> Column:
        return transform(
            schemas,
            lambda schema: _build_check(value, schema, path, role, context["refs"]),
        )

    checks = _concat_arrays(
        transform(map_entries(context["members"]), build_property_check),
        transform(context["elements"], build_item_check),
        *[
            build_subschema_checks(_get_rule(context, role).try_cast(_ARRAY), role)
            for role in ("allOf", "anyOf", "oneOf")
        ],
        build_subschema_checks(array(_get_rule(context, "not")), "not"),
        build_subschema_checks(array(context["target"]), _REQUIRED_ROLE),
    )
    return F.filter(checks, lambda check: check["schema"].isNotNull())


def _propagate_failures(failed_below: Column, level: Column) -> Column:
    """Return the failed checks at one level, given the failed checks at the level below."""

    def resolve_outcome(outcome: Column, index: Column) -> Column:
        def get_failed_children(role: str) -> Column:
            return F.filter(
                failed_below,
                lambda child: (child["parent"] == index) & (child["role"] == role),
            )

        def check_combinator(
            role: str, is_violated: Callable[[Column], Column]
        ) -> Column:
            n_passed = size(
                F.filter(outcome["roles"], lambda child_role: child_role == role)
            ) - size(get_failed_children(role))
            has_role = array_contains(outcome["roles"], role)
            return when(
                has_role & is_violated(n_passed),
                array(concat(lit(f"{role}:"), outcome["path"])),
            )

        violations = _concat_arrays(
            outcome["problems"],
            flatten(get_failed_children(_REQUIRED_ROLE)["problems"]),
            check_combinator("anyOf", lambda n_passed: n_passed == 0),
            check_combinator("oneOf", lambda n_passed: n_passed != 1),
            check_combinator("not", lambda n_passed: n_passed > 0),
        )
        return _build_struct(
            parent=outcome["parent"],
            role=outcome["role"],
            problems=array_distinct(violations),
        )

    return F.filter(
        transform(level, resolve_outcome), lambda result: size(result["problems"]) > 0
    )


def _resolve_ref(ref: Column, root_schema: Column) -> Column:
    """Resolve a JSON pointer such as ``#/$defs/node`` against the root schema."""

    def resolve_segment(schema: Column, segment: Column) -> Column:
        name = replace(replace(segment, lit("~1"), lit("/")), lit("~0"), lit("~"))
        element = get(schema.try_cast(_ARRAY), segment.try_cast("int"))
        return coalesce(try_element_at(schema.try_cast(_OBJECT), name), element)

    return when(
        ref.rlike("^#(/|$)"),
        aggregate(
            regexp_extract_all(ref, lit("/([^/]*)")), root_schema, resolve_segment
        ),
    )


def _get_rule(context: Column, keyword: str) -> Column:
    return try_element_at(context["rules"], lit(keyword))


def _count_matches(document: Column, pattern: str) -> Column:
    return zeroifnull(regexp_count(to_json(document), lit(pattern)))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return transform(array(value), func)[0]


def _concat_arrays(*arrays: Column) -> Column:
    return flatten(array_compact(array(*arrays)))


def _build_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
