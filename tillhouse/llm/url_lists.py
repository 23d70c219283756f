"""Check each URL capture against the blocklists and allowlists as of its fetch time.

Lookups are point-in-time because a domain's content can change after it is crawled. No Python UDFs
are used. Timelines are range-partitioned to handle captures or entries skewed toward a single host.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    count,
    explode,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    zeroifnull,
)

from tillhouse.operators.joins import join_on_keys
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.session import checkpointed

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, "
    "listed_at timestamp_ntz, expires_at timestamp_ntz"
)

# In ascending precedence, to break ties between entries with the same timestamp.
_ACTIONS = ["remove", "allow", "block"]
_RULE_KEY = ["list_name", "pattern"]
_CAPTURE_KEY = ["url", "fetched_at"]
# Extracts the host (group 1) and path (group 2), skipping any scheme, user info and port.
_URL_REGEX = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``ENTRIES_SCHEMA`` rows to non-overlapping ``action`` intervals per list and pattern.

    An entry is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive): the earlier of
    its expiry and the next entry's timestamp, or null if open-ended. A ``remove`` only closes the
    previous interval. For equal timestamps, block takes precedence over allow and allow over
    remove, then the later expiry wins. Entries without a host, a timestamp or a supported action
    are dropped. A null ``list_name`` is treated as its own list.
    """
    action = lower("action").alias("action")
    expiry = col("expires_at")
    action_rank = array_position(lit(_ACTIONS), action)
    deduplicated = (
        entries.dropna(subset="listed_at")
        .filter((size(_host_labels("pattern")) > 0) & (action_rank > 0))
        .select(
            "list_name",
            _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
                "pattern"
            ),
            col("listed_at").alias("valid_from"),
            struct(action_rank, expiry.isNull(), expiry, action).alias("entry"),
        )
        .groupBy(*_RULE_KEY, "valid_from")
        .agg(F.max("entry").alias("entry"))
    )
    start = col("valid_from")
    end = col("valid_to")
    return (
        OrderedGroups.all_crowded(_RULE_KEY)
        .with_previous(deduplicated, "next", start, [start.desc()])
        .withColumn("valid_to", least("next", "entry.expires_at"))
        .select(*_RULE_KEY, "entry.action", start, end)
        .filter((col("action") != "remove") & (end.isNull() | (start < end)))
    )


def flag_blocked_captures(
    captures: DataFrame, entries: DataFrame, key: str = "page_id"
) -> DataFrame:
    """Return each capture's ``key``, ``url``, ``fetched_at``, ``blocked`` flag and deciding rule.

    A pattern is a host, which also matches its subdomains, and an optional path prefix. Matching
    ignores host case, scheme, port, query and fragment. ``n_active`` counts the matching entries
    active at fetch time. The entry with the longest host, then the longest path, takes precedence,
    and its ``validity_intervals`` columns are added. Ties go to block over allow, then to the
    greater list name.

    Returns one row per input row, including duplicates. A capture with a null, empty or malformed
    URL or a null fetch time matches nothing and is not blocked; nothing is blocked if ``entries``
    is empty. Lookup depth is capped at the deepest pattern, regardless of URL length. Extra columns
    are ignored.
    """
    captures = captures.select(key, *_CAPTURE_KEY)
    intervals = checkpointed(validity_intervals(entries))
    rule_cols = ["action", *_RULE_KEY, "valid_from", "valid_to"]
    precedence = struct(
        size(_host_labels("pattern")), size(_path_segments("pattern")), *rule_cols
    )
    best_matches = (
        _join_active_intervals(_match_candidate_rules(captures, intervals), intervals)
        .groupBy(*_CAPTURE_KEY)
        .agg(count("*").alias("n_active"), F.max(precedence).alias("deciding"))
    )
    return join_on_keys(captures, best_matches, _CAPTURE_KEY, "left").select(
        *captures.columns,
        col("deciding.action").eqNullSafe("block").alias("blocked"),
        zeroifnull("n_active").alias("n_active"),
        *[f"deciding.{name}" for name in rule_cols],
    )


def _host_labels(url: str) -> Column:
    parts = split(lower(regexp_extract(url, _URL_REGEX, 1)), "[.]")
    return array_remove(array_remove(parts, ""), "*")


def _path_segments(url: str) -> Column:
    return array_remove(split(regexp_extract(url, _URL_REGEX, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _match_candidate_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each distinct capture to every list and pattern matching its URL, regardless of time."""
    depths = intervals.agg(
        *[
            F.max(size(split_fn("pattern")))
            for split_fn in (_host_labels, _path_segments)
        ]
    )
    max_labels, max_segments = (lit(depth or 1) for depth in depths.first())
    labels = col("labels")
    segments = col("segments")
    suffix_lengths = sequence(lit(1), least(size(labels), max_labels))
    prefix_lengths = sequence(lit(0), least(size(segments), max_segments))
    candidate_pattern = _build_pattern(
        F.slice(labels, -col("n_labels"), col("n_labels")),
        F.slice(segments, 1, col("n_segments")),
    )
    candidates = (
        captures.select(*_CAPTURE_KEY)
        .dropna()
        .distinct()
        .select(
            "*",
            _host_labels("url").alias("labels"),
            _path_segments("url").alias("segments"),
        )
        .filter(size(labels) > 0)
        .withColumn("n_labels", explode(suffix_lengths))
        .withColumn("n_segments", explode(prefix_lengths))
        .select(*_CAPTURE_KEY, candidate_pattern.alias("pattern"))
    )
    return join_on_keys(
        candidates, intervals.select(*_RULE_KEY).distinct(), ["pattern"]
    )


def _join_active_intervals(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each lookup to its rule's latest interval, keeping those active at fetch time."""
    interval = struct("action", "valid_from", "valid_to").alias("interval")
    timeline = lookups.unionByName(
        intervals.select(*_RULE_KEY, col("valid_from").alias("fetched_at"), interval),
        allowMissingColumns=True,
    )
    # Interval rows have a null URL, so they sort before lookups with the same timestamp.
    return (
        OrderedGroups.all_crowded(_RULE_KEY)
        .with_previous(
            checkpointed(timeline), "latest", col("interval"), ["fetched_at", "url"]
        )
        .select(*_CAPTURE_KEY, *_RULE_KEY, "latest.*")
        .dropna(subset=["url", "action"])
        .filter(col("valid_to").isNull() | (col("fetched_at") < col("valid_to")))
    )
