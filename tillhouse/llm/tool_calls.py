"""Link tool calls in chat logs to their results and serialize each entry as canonical JSON.

Uses no Python UDFs and never collects a whole conversation, so conversations can be of any length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    some,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.json_values import to_canonical_json, schema_errors
from tillhouse.operators.joins import join_on_keys
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.stack import union_all
from tillhouse.session import checkpointed

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)

# Arguments reference another call's result as "${<call id>}".
_REFERENCE_PATTERN = r'\$\{([^{}"]+)\}'
_CALL_KEY = ["conv_id", "call_id"]


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per transcript entry with its ``position``, ``kind``, ``errors`` and ``json``.

    ``messages`` follows ``MESSAGES_SCHEMA``; rows with the role ``tool`` are results. ``tools`` has
    each tool's ``name`` and the JSON Schema of its ``parameters``. An entry is a ``message``, a
    ``call`` joined to its result by conversation and call id, or an unmatched ``result``. Entries
    keep their log order, except that a call is moved after any calls whose results its arguments
    reference as ``${<id>}``.

    Invalid entries are kept, and ``errors`` lists the problems:

    - a call with ``no result``, an ``unknown tool``, ``malformed arguments``, a schema violation,
      an ``unknown reference``, or a ``cycle`` that it is part of or blocked by;
    - a ``repeated id``, since only the first call and the first result with an id are linked;
    - a result with ``no call``. Null ids never match.

    Identical rows are deduplicated. A null ``conv_id`` is treated as its own conversation, and null
    turns sort first. Ties within a turn are broken by a content hash. A row with tool calls and
    null or empty text produces no message entry. A tool with several schemas uses the greatest one,
    and a tool with none accepts any arguments. Extra columns are ignored, and empty input produces
    no rows.
    """
    content_cols = ["role", "text", "tool_calls", "tool_call_id"]
    tiebreaker = xxhash64(to_json(struct(*content_cols))).alias("tie")
    rows = messages.select("conv_id", "turn", *content_cols, tiebreaker)
    calls = rows.select("*", posexplode("tool_calls").alias("number", "call")).select(
        "conv_id",
        col("call.id").alias("call_id"),
        _entry_sort_key(col("number")),
        "call.name",
        "call.arguments",
    )
    is_result = col("role").eqNullSafe("tool")
    results = rows.filter(is_result).select(
        "conv_id",
        col("tool_call_id").alias("call_id"),
        _entry_sort_key(lit(-1)),
        "text",
    )
    calls = checkpointed(calls.distinct())
    results = results.distinct()
    has_message = (col("text") != "") | (zeroifnull(array_size("tool_calls")) == 0)
    message_entries = rows.filter(~is_result & has_message).select(
        _entry_sort_key(lit(-1)),
        lit("message").alias("kind"),
        lit(None).cast("string").alias("call_id"),
        _error_array({}).alias("errors"),
        to_canonical_json(role=col("role"), content=col("text")).alias("json"),
    )

    links = checkpointed(_links(calls, results))
    # Messages hold most of the text, so they skip checkpointing and shuffle only to get positions.
    entries = message_entries.union(
        checkpointed(union_all(_join_calls_to_results(calls, results, links, tools)))
    )
    positioned = entries.join(
        _topological_positions(entries.select("place").distinct(), calls, links),
        "place",
    )
    return positioned.distinct().select(
        "place.conv_id",
        "position",
        "kind",
        "call_id",
        concat("errors", "order_errors").alias("errors"),
        "json",
    )


def _entry_sort_key(call_index: Column) -> Column:
    """Build a unique entry key that sorts in log order. A message precedes its own calls."""
    return struct("conv_id", "turn", "tie", call_index.alias("number")).alias("place")


def _error_array(error_conditions: dict[str, Column]) -> Column:
    errors = array(
        *[when(condition, name) for name, condition in error_conditions.items()]
    )
    return array_compact(errors.cast("array<string>"))


def _links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return each call id's ``first_call`` and ``first_result`` sort keys; either may be null."""
    first_calls, first_results = (
        df.dropna(subset="call_id").groupBy(*_CALL_KEY).agg(F.min("place").alias(name))
        for df, name in ((calls, "first_call"), (results, "first_result"))
    )
    return join_on_keys(
        first_calls, first_results.hint("shuffle_hash"), _CALL_KEY, "full"
    )


def _join_calls_to_results(
    calls: DataFrame, results: DataFrame, links: DataFrame, tools: DataFrame
) -> list[DataFrame]:
    """Return the validated calls joined to their results, and the unmatched results."""
    sort_key = col("place")
    first_call = col("first_call")
    first_result = col("first_result")
    hinted_links = links.hint("shuffle_hash")
    results = checkpointed(join_on_keys(results, hinted_links, _CALL_KEY, "left"))
    is_matched = first_call.isNotNull() & (sort_key == first_result)
    result_value = coalesce(try_parse_json("text"), col("text").try_cast("variant"))
    error_conditions = {
        "no call": first_call.isNull(),
        "repeated id": sort_key != first_result,
    }
    unmatched_results = results.filter(~is_matched).select(
        sort_key,
        lit("result").alias("kind"),
        "call_id",
        _error_array(error_conditions).alias("errors"),
        to_canonical_json(id=col("call_id"), result=result_value).alias("json"),
    )

    matched_results = results.filter(is_matched).select(
        first_call.alias("place"), "text"
    )
    declared_schema = coalesce(F.max("parameters"), lit("{}"))
    schemas = tools.groupBy("name").agg(declared_schema.alias("schema"))
    parsed, schema = col("parsed"), col("schema")
    error_conditions = {
        "repeated id": sort_key != first_call,
        "no result": first_result.isNull(),
        "unknown tool": schema.isNull(),
        "malformed arguments": parsed.isNull(),
    }
    schema_violations = coalesce(
        schema_errors(parsed, schema, _REFERENCE_PATTERN), array()
    )
    json_fields = {"id": col("call_id"), "name": col("name"), "result": result_value}
    arguments = coalesce(parsed, col("arguments").try_cast("variant"))
    # Checkpoint the joins first, or the large schema validation would be replanned after each one.
    joined = checkpointed(
        join_on_keys(calls, hinted_links, _CALL_KEY, "left")
        .join(matched_results, "place", "left")
        .transform(join_on_keys, schemas.dropna(), ["name"], "left")
    )
    call_entries = joined.withColumn("parsed", try_parse_json("arguments")).select(
        sort_key,
        lit("call").alias("kind"),
        "call_id",
        concat(_error_array(error_conditions), schema_violations).alias("errors"),
        to_canonical_json(arguments=arguments, **json_fields).alias("json"),
    )
    return [call_entries, unmatched_results]


def _topological_positions(
    sort_keys: DataFrame, calls: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each entry's ``position`` in topological order, and its ``order_errors``."""
    referenced_ids = array_distinct(
        regexp_extract_all("arguments", lit(_REFERENCE_PATTERN), 1)
    )
    references = calls.select(
        "conv_id", "place", explode(referenced_ids).alias("call_id")
    )
    references = checkpointed(
        join_on_keys(references, links, _CALL_KEY, "left").select(
            "place", col("first_call").alias("needs")
        )
    )
    unresolved = references.filter(col("needs").isNull()).groupBy("place").count()
    error_conditions = {
        "unknown reference": col("count").isNotNull(),
        "cycle": col("stuck"),
    }
    keyed = (
        sort_keys.join(
            _find_calls_to_reorder(references.dropna(subset="needs")), "place", "left"
        )
        .join(unresolved, "place", "left")
        .select(
            "place",
            "place.conv_id",
            coalesce("behind", "place").alias("behind"),
            zeroifnull("layer").alias("layer"),
            _error_array(error_conditions).alias("order_errors"),
        )
    )
    groups = OrderedGroups.all_crowded(["conv_id"])
    order_cols = ["behind", "layer", "place"]
    numbered = groups.with_sum_before(
        checkpointed(keyed), "position", lit(1), order_cols
    )
    return numbered.select("place", "position", "order_errors")


def _find_calls_to_reorder(edges: DataFrame) -> DataFrame:
    """Find calls logged before their dependencies and compute where to move them.

    Each call moves after its anchor (``behind``), its latest transitive dependency. Calls with the
    same anchor are assigned a ``layer`` as in Kahn's algorithm, and those blocked by a cycle are
    flagged ``stuck``. Both loops run one iteration per edge of an out-of-order dependency chain;
    chains already in order add no iterations.
    """
    sort_key, anchor = col("place"), col("behind")
    moved = edges.toDF("place", "behind").filter(anchor >= sort_key)
    moved = moved.groupBy(sort_key).agg(F.max(anchor).alias("behind"))
    while True:
        propagated = edges.join(moved.toDF("needs", "behind"), "needs")
        updated = checkpointed(
            moved.withColumn("before", anchor)
            .unionByName(
                propagated.filter(anchor >= sort_key), allowMissingColumns=True
            )
            .groupBy(sort_key)
            .agg(F.max(anchor).alias("behind"), F.max("before").alias("before"))
        )
        moved = updated.drop("before")
        if updated.filter(~anchor.eqNullSafe(col("before"))).isEmpty():
            break

    pending_edges = checkpointed(
        propagated.join(moved, ["place", "behind"], "left_semi")
    )
    count, has_cycle = pending_edges.count(), False
    passes = [moved.select(sort_key, lit(has_cycle).alias("stuck"))]
    while count and not has_cycle:
        blocked = pending_edges.select(sort_key).distinct()
        pending_edges = checkpointed(
            pending_edges.join(blocked.toDF("needs"), "needs", "left_semi")
        )
        previous_count = count
        count = pending_edges.count()
        has_cycle = count == previous_count
        passes.append(blocked.withColumn("stuck", lit(has_cycle)))
    layer_aggs = [F.count("*").alias("layer"), some("stuck").alias("stuck")]
    return moved.join(union_all(passes).groupBy("place").agg(*layer_aggs), "place")
