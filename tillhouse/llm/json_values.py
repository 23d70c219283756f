"""Canonical JSON and JSON Schema validation, as column expressions over Spark's variant type."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    concat,
    concat_ws,
    create_map,
    exists,
    flatten,
    format_string,
    get,
    lit,
    map_entries,
    map_filter,
    map_keys,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

# The JSON Schema type of a value, by the first character of its text. Anything else is a number.
_JSON_TYPES_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Maps each combinator keyword to a check on the number of subschemas that the value satisfies.
_COMBINATOR_CHECKS = {
    "anyOf": lambda n: n > 0,
    "oneOf": lambda n: n == 1,
    "not": lambda n: n == 0,
}

# ``branch`` identifies the combinator subschema an error belongs to, or is "" at the top level.
_ERROR_FIELDS = "branch: string, path: string, keyword: string"


def to_canonical_json(**members: Column) -> Column:
    """Serialize to a compact JSON object with recursively sorted keys and no null members.

    A variant stores its keys sorted, its strings unescaped and its decimals without trailing zeros.
    """
    return to_json(struct(*[members[name].alias(name) for name in sorted(members)]))


def schema_errors(value: Column, schema: Column, placeholder: str) -> Column:
    """Validate a variant against a JSON Schema and return sorted ``"<path>: <keyword>"`` errors.

    ``schema`` is JSON text of any depth. These keywords are validated, and all others are ignored:

    - for any value ``type``, ``enum``, ``const``, ``allOf``, ``anyOf``, ``oneOf``, ``not`` and
      ``$ref``, which may be recursive, and fails unless it resolves within the same schema;
    - for numbers ``minimum``, ``maximum``, ``exclusiveMinimum`` and ``exclusiveMaximum``;
    - for strings ``minLength`` and ``maxLength``;
    - for arrays ``items``, ``prefixItems``, ``minItems``, ``maxItems`` and ``uniqueItems``;
    - for objects ``required``, ``properties``, ``additionalProperties``, ``minProperties`` and
      ``maxProperties``.

    Strings that fully match ``placeholder``, a regex for values filled in later, skip validation.
    """
    root = try_parse_json(schema)

    def build_nodes(visits: Column, level: Column) -> Column:
        visits = F.filter(visits, lambda visit: visit["schema"].isNotNull())
        nodes = transform(
            visits, lambda visit, index: _make_node(visit, level, index, root)
        )
        return F.filter(nodes, lambda node: ~node.json.rlike(f'^"{placeholder}"$'))

    def validate_level(state: Column, level: Column) -> Column:
        def advance_state(nodes: Column) -> Column:
            return struct(
                _flat_map(nodes, _next_visits).alias("visits"),
                concat(state.errors, _flat_map(nodes, _validate_node)).alias("errors"),
                concat(_flat_map(nodes, _get_combinators), state.choices).alias(
                    "choices"
                ),
            )

        # Transform a single-element array so the nodes are evaluated once instead of three times.
        next_state = transform(
            F.array(build_nodes(state.visits, level)), advance_state
        )[0]
        return when(F.size(state.visits) > 0, next_state).otherwise(state)

    def finalize_errors(state: Column) -> Column:
        errors = aggregate(state.choices, state.errors, _resolve_combinator)
        errors = F.filter(errors, lambda error: error.branch == "")
        messages = transform(
            errors, lambda error: concat_ws(": ", error.path, error.keyword)
        )
        return sort_array(array_distinct(messages))

    initial_state = struct(
        F.array(_make_visit(lit(""), lit("$"), value, root)).alias("visits"),
        F.array().cast(f"array<struct<{_ERROR_FIELDS}>>").alias("errors"),
        F.array()
        .cast(f"array<struct<{_ERROR_FIELDS}, prefix: string, size: int>>")
        .alias("choices"),
    )
    # Bound the depth: each schema level opens an object, and $ref can repeat them per value level.
    value_depth = when(
        schema.contains("$ref"), regexp_count(to_json(value), lit(r"[{\[]"))
    )
    max_depth = (regexp_count(schema, lit("[{]")) + 1) * (zeroifnull(value_depth) + 1)
    return aggregate(
        sequence(lit(1), max_depth), initial_state, validate_level, finalize_errors
    )


def _make_visit(
    branch: Column,
    path: Column,
    value: Column,
    schema: Column,
    seen_refs: Column | None = None,
) -> Column:
    """Pair a value with a schema to validate. ``seen_refs`` lists references followed for it."""
    seen_refs = F.array().cast("array<string>") if seen_refs is None else seen_refs
    fields = dict(
        branch=branch, path=path, value=value, schema=schema, followed=seen_refs
    )
    return struct(*[field.alias(name) for name, field in fields.items()])


def _make_node(visit: Column, level: Column, index: Column, root: Column) -> Column:
    pointer = try_variant_get(visit["schema"], "$['$ref']", "string")
    return struct(
        *[visit[name].alias(name) for name in ("branch", "path", "value", "followed")],
        concat_ws(".", level, index).alias("id"),
        to_json(visit.value).alias("json"),
        _object_members(visit["schema"]).alias("rules"),
        _resolve_pointer(root, pointer).alias("target"),
        (to_json(visit["schema"]) == "false").alias("forbidden"),
    )


def _resolve_pointer(root: Column, pointer: Column) -> Column:
    """Resolve a JSON pointer such as ``#/$defs/leg`` against ``root``; return null if not found."""

    def resolve_token(parent: Column, token: Column) -> Column:
        key = regexp_replace(regexp_replace(token, "~1", "/"), "~0", "~")
        return coalesce(
            _object_members(parent)[key],
            get(_array_elements(parent), token.try_cast("int")),
        )

    tokens = regexp_extract_all(pointer, lit("/([^/]*)"), 1)
    return when(pointer.rlike("^#(/|$)"), aggregate(tokens, root, resolve_token))


def _next_visits(node: Column) -> Column:
    """Return visits for a value's members and elements, and for its ``$ref`` and subschemas."""
    rules = node.rules
    reference = node.rules["$ref"].try_cast("string")

    def visit_member(entry: Column) -> Column:
        schema = coalesce(
            _object_members(rules["properties"])[entry.key],
            rules["additionalProperties"],
        )
        return _make_visit(
            node.branch, concat(node.path, lit("."), entry.key), entry.value, schema
        )

    def visit_element(value: Column, index: Column) -> Column:
        schema = coalesce(
            get(_array_elements(rules["prefixItems"]), index), rules["items"]
        )
        return _make_visit(
            node.branch, format_string("%s[%d]", node.path, index), value, schema
        )

    def visit_subschema(schema: Column, branch: Column) -> Column:
        seen_refs = concat(node.followed, F.array(reference))
        return _make_visit(branch, node.path, node.value, schema, seen_refs)

    def visit_branches(combinator: Column) -> Column:
        return transform(
            _get_subschemas(rules[combinator.keyword]),
            lambda schema, index: visit_subschema(
                schema, concat(combinator.prefix, index)
            ),
        )

    is_new_ref = ~exists(node.followed, lambda seen_ref: seen_ref.eqNullSafe(reference))
    subschemas = _concat_arrays(
        F.array(when(is_new_ref, node.target)), _array_elements(rules["allOf"])
    )
    return _concat_arrays(
        transform(map_entries(_object_members(node.value)), visit_member),
        transform(_array_elements(node.value), visit_element),
        transform(subschemas, lambda schema: visit_subschema(schema, node.branch)),
        _flat_map(_get_combinators(node), visit_branches),
    )


def _get_combinators(node: Column) -> Column:
    """Return a node's combinators, each with its subschema count and branch ``prefix``."""

    def make_combinator(keyword: Column) -> Column:
        prefix = concat(node.id, keyword).alias("prefix")
        size = F.size(_get_subschemas(node.rules[keyword])).alias("size")
        return _make_error(node.branch, node.path, keyword, prefix, size)

    return _concat_arrays(
        transform(
            F.filter(map_keys(node.rules), lambda key: key.isin(*_COMBINATOR_CHECKS)),
            make_combinator,
        )
    )


def _resolve_combinator(errors: Column, combinator: Column) -> Column:
    """Drop a combinator's branch errors, adding one error if it fails. Resolve innermost first."""
    failed = array_distinct(
        F.filter(errors.branch, lambda name: name.startswith(combinator.prefix))
    )
    n_passed = combinator.size - F.size(failed)
    is_valid = coalesce(
        *[
            when(combinator.keyword == k, check(n_passed))
            for k, check in _COMBINATOR_CHECKS.items()
        ]
    )
    return _concat_arrays(
        F.filter(errors, lambda error: ~error.branch.startswith(combinator.prefix)),
        when(
            ~is_valid,
            F.array(
                _make_error(combinator.branch, combinator.path, combinator.keyword)
            ),
        ),
    )


def _validate_node(node: Column) -> Column:
    rules, value = node.rules, node.value
    type_map = create_map(
        *[lit(part) for pair in _JSON_TYPES_BY_FIRST_CHAR.items() for part in pair]
    )
    json_type = coalesce(type_map[substring(node.json, 1, 1)], lit("number"))
    number = when(json_type == "number", value.try_cast("double"))
    length = when(json_type == "string", F.length(value.try_cast("string")))
    is_integer = coalesce(number % 1 == 0, lit(False))
    n_items = array_size(_array_elements(value))
    distinct_items = array_distinct(
        transform(_array_elements(value), lambda x: to_json(x))
    )

    def is_violated(keyword: Column, rule: Column) -> Column:
        types = _get_subschemas(rule).try_cast("array<string>")
        bound = rule.try_cast("double")
        # Older JSON Schema drafts use a boolean to make ``minimum`` or ``maximum`` exclusive.
        is_true = to_json(rule) == "true"
        is_boolean = to_json(rule).isin("true", "false")
        exclusive_min, exclusive_max = (
            when(is_true, rules[name].try_cast("double")).when(~is_boolean, bound)
            for name in ("minimum", "maximum")
        )
        checks = {
            "type": ~exists(
                types, lambda t: (t == json_type) | ((t == "integer") & is_integer)
            ),
            "enum": ~exists(_array_elements(rule), lambda x: to_json(x) == node.json),
            "const": to_json(rule) != node.json,
            "$ref": node.target.isNull(),
            "exclusiveMinimum": number <= exclusive_min,
            "exclusiveMaximum": number >= exclusive_max,
            "uniqueItems": is_true & (array_size(distinct_items) < n_items),
        }
        for min_keyword, max_keyword, actual in (
            ("minimum", "maximum", number),
            ("minLength", "maxLength", length),
            ("minItems", "maxItems", n_items),
            (
                "minProperties",
                "maxProperties",
                array_size(map_keys(_object_members(value))),
            ),
        ):
            checks |= {min_keyword: actual < bound, max_keyword: actual > bound}
        return coalesce(
            *[when(keyword == name, check) for name, check in checks.items()]
        )

    def make_required_error(name: Column) -> Column:
        return _make_error(
            node.branch, concat_ws(".", node.path, name), lit("required")
        )

    forbidden = when(node.forbidden, F.array(lit("not allowed")))
    violations = coalesce(forbidden, map_keys(map_filter(rules, is_violated)))
    required = rules["required"].try_cast("array<string>")
    return _concat_arrays(
        transform(
            violations, lambda keyword: _make_error(node.branch, node.path, keyword)
        ),
        transform(
            array_except(required, map_keys(_object_members(value))),
            make_required_error,
        ),
    )


def _make_error(
    branch: Column, path: Column, keyword: Column, *extra_cols: Column
) -> Column:
    return struct(
        branch.alias("branch"),
        path.alias("path"),
        keyword.alias("keyword"),
        *extra_cols,
    )


def _flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    return flatten(transform(items, func))


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays, treating null arrays as empty."""
    return concat(*[coalesce(array, F.array()) for array in arrays])


def _get_subschemas(rule: Column) -> Column:
    return coalesce(_array_elements(rule), F.array(rule))


def _object_members(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _array_elements(value: Column) -> Column:
    return value.try_cast("array<variant>")
