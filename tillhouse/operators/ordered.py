"""Running aggregates over ordered groups that stay parallel under data skew.

A standard window sorts each key in a single task, so this module counts rows per key first. Regular
keys use a standard window. *Hot* keys are range-partitioned by the sort order; each range is
aggregated independently and then combined with the totals of the preceding ranges.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import join_on_keys
from tillhouse.session import checkpointed

HOT_KEY_ROWS_SETTING = "spark.tillhouse.crowdedKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Maximum number of hot keys tracked individually. Above this, every key is treated as hot.
MAX_LISTED_KEYS = 1000

# Maximum states per key for the interval join, which compares an event with each state of its key.
MAX_JOINED_STATES = 256

Order = Sequence[Column | str]


class _RunningAggregate(NamedTuple):
    """Functions to aggregate a window, aggregate a range, and merge a later and an earlier result."""

    over_rows: Callable[[Column], Column]
    over_range: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _RunningAggregate(
    F.sum, F.sum, lambda later, earlier: coalesce(later + earlier, later, earlier)
)
_LAST_NON_NULL = _RunningAggregate(
    lambda value: last(value, ignorenulls=True),
    lambda value: max_by(value, when(value.isNotNull(), col("_position"))),
    coalesce,
)


class OrderedGroups:
    """Skew-aware windows over ``df`` grouped by ``keys``, reusable for any subset of its rows.

    Hot keys are detected once, which evaluates ``df``, so pass a scan or a checkpoint. Each
    method's ``order_by`` must uniquely order a key's rows, since ties cannot be split across range
    partitions. A key with more than ``most`` rows is hot even if the session threshold is higher.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], most: int | None = None):
        threshold = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        threshold = min(threshold, most or threshold)
        key_hash = xxhash64(*keys)
        hot_keys = (
            df.groupBy(key_hash.alias("hash")).count().filter(col("count") > threshold)
        )
        hot_hashes = [
            row.hash for row in hot_keys.orderBy("hash").take(MAX_LISTED_KEYS + 1)
        ]
        self._keys = list(keys)
        self.any_crowded = bool(hot_hashes)
        self.is_crowded = (
            key_hash.isin(hot_hashes)
            if len(hot_hashes) <= MAX_LISTED_KEYS
            else lit(True)
        )

    @classmethod
    def all_crowded(cls, keys: Sequence[str]) -> "OrderedGroups":
        """Treat every key as hot and skip detection, for data that is known to be skewed."""
        groups = cls.__new__(cls)
        groups._keys, groups.any_crowded, groups.is_crowded = (
            list(keys),
            True,
            lit(True),
        )
        return groups

    def with_previous(
        self, df: DataFrame, name: str, value: Column, order_by: Order
    ) -> DataFrame:
        """Add the last non-null ``value`` among the key's preceding rows."""
        return self._with_running(df, name, value, order_by, _LAST_NON_NULL)

    def with_sum_before(
        self, df: DataFrame, name: str, value: Column, order_by: Order
    ) -> DataFrame:
        """Add the sum of ``value`` over the key's preceding rows, or 0 for its first row."""
        summed = self._with_running(df, name, value, order_by, _SUM)
        return summed.withColumn(name, coalesce(name, lit(0)))

    def thin_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate the rows of hot keys only, for callers that discard duplicates anyway."""
        if not self.any_crowded:
            return df
        return df.filter(~self.is_crowded).unionByName(
            df.filter(self.is_crowded).distinct()
        )

    def _with_running(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        order_by: Order,
        aggregate: _RunningAggregate,
    ) -> DataFrame:
        keys = self._keys
        range_keys = [*self._keys, "_range"]
        running_by_key = aggregate.over_rows(value).over(
            _preceding_rows_window(keys, order_by)
        )
        if not self.any_crowded:
            return df.withColumn(name, running_by_key)

        # Range boundaries are sampled, so checkpoint the partition assignment before using it twice.
        partitioned = checkpointed(
            df.filter(self.is_crowded)
            .repartitionByRange(*keys, *order_by)
            .sortWithinPartitions(*keys, *order_by)
            .withColumn("_range", spark_partition_id())
            .withColumn("_position", monotonically_increasing_id())
        )
        preceding_total = aggregate.over_rows(col("_total")).over(
            _preceding_rows_window(keys, ["_range"])
        )
        carry_df = (
            partitioned.groupBy(*range_keys)
            .agg(aggregate.over_range(value).alias("_total"))
            .select(*range_keys, preceding_total.alias("_carry"))
        )
        running_by_range = aggregate.over_rows(value).over(
            _preceding_rows_window(range_keys, ["_position"])
        )
        hot_df = (
            join_on_keys(partitioned, carry_df, range_keys)
            .withColumn(name, running_by_range)
            .withColumn(name, aggregate.combine(col(name), col("_carry")))
            .drop("_range", "_position", "_carry")
        )
        return (
            df.filter(~self.is_crowded)
            .withColumn(name, running_by_key)
            .unionByName(hot_df)
        )


def with_row_number(df: DataFrame, name: str, order_by: Order) -> DataFrame:
    """Add a global row number starting at 1. ``df`` is read more than once."""
    keyed = df.withColumn("_all", lit(0))
    numbered = OrderedGroups(keyed, ["_all"]).with_sum_before(
        keyed, name, lit(1), order_by
    )
    return numbered.withColumn(name, col(name) + 1).drop("_all")


def compute_rank_offsets(
    df: DataFrame, keys: Sequence[str], value: str, name: str, descending: bool = False
) -> DataFrame:
    """For each key and distinct ``value``, count rows with a smaller value (greater if descending).

    Only distinct values are sorted, so ties add no sorting cost. ``df`` is read more than once.
    """
    counts = df.groupBy(*keys, value).agg(count("*").alias("_ties"))
    order_by = [desc(value) if descending else asc(value)]
    offsets = OrderedGroups(counts, keys).with_sum_before(
        counts, name, col("_ties"), order_by
    )
    return offsets.drop("_ties")


def with_rank(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Add each row's rank within its key, 1 for the greatest ``value``; ties share a rank."""
    ranked = join_on_keys(
        df, compute_rank_offsets(df, keys, value, name, descending=True), [*keys, value]
    )
    return ranked.withColumn(name, (col(name) + 1).cast("int"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute each key's ``median`` of non-null values without collecting them in one buffer."""
    counts = (
        df.dropna(subset=[value]).groupBy(*keys, value).agg(count("*").alias("_ties"))
    )
    groups = OrderedGroups(counts, keys)
    ties = col("_ties")
    rows_below = col("_below")
    rows_above = col("_above")
    cumulative = groups.with_sum_before(counts, "_below", ties, [asc(value)])
    cumulative = groups.with_sum_before(cumulative, "_above", ties, [desc(value)])
    middle_values = cumulative.filter(F.abs(rows_below - rows_above) <= ties)
    return middle_values.groupBy(*keys).agg(
        (F.min(value) / 2 + F.max(value) / 2).alias("median")
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time: str,
    state_col: str,
    broadcast_states: bool = False,
) -> DataFrame:
    """Join each event to its key's latest ``state_col`` value at or before the event's ``time``.

    Ties on time resolve to the greatest state. Null keys and times never match. Short histories
    use an interval join; set ``broadcast_states`` only after checking that ``states`` is small.
    Long histories are unioned with their events and forward-filled. ``states`` is read more than
    once.
    """
    common_schema = events.select(*keys, time).union(states.select(*keys, time)).schema
    casts = {
        field.name: col(field.name).cast(field.dataType) for field in common_schema
    }
    events = events.withColumns(casts)
    states = states.withColumns(casts)
    states = states.dropna(subset=[*keys, time]).select(
        *keys, time, col(state_col).alias("_state")
    )
    state_groups = OrderedGroups(states, keys, MAX_JOINED_STATES)
    if not state_groups.any_crowded:
        return _as_of_join_by_interval(
            events, states, keys, time, state_col, broadcast_states
        )
    events = checkpointed(events)
    is_hot = state_groups.is_crowded
    regular_df = _as_of_join_by_interval(
        events.filter(~is_hot),
        states.filter(~is_hot),
        keys,
        time,
        state_col,
        broadcast_states,
    )
    hot_df = _as_of_join_by_union(
        events.filter(is_hot), states.filter(is_hot), keys, time, state_col
    )
    return regular_df.union(hot_df)


def _as_of_join_by_interval(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time: str,
    state_col: str,
    broadcast_states: bool,
) -> DataFrame:
    """Join events to state validity intervals.

    A state is valid until its key's next state, so each event matches at most one interval.
    """
    right_keys = {key: f"_span_{key}" for key in keys}
    valid_to = lead(time).over(Window.partitionBy(*keys).orderBy(time, "_state"))
    intervals = states.withColumn("_until", valid_to).withColumnsRenamed(
        right_keys | {time: "_from"}
    )
    conditions = [col(key) == col(right_key) for key, right_key in right_keys.items()]
    has_started = col("_from") <= col(time)
    before_end = col(time) < col("_until")
    conditions += [has_started, isnull("_until") | before_end]
    joined = events.join(
        broadcast(intervals) if broadcast_states else intervals, conditions, "left"
    )
    return joined.select(*events.columns, col("_state").alias(state_col))


def _as_of_join_by_union(
    events: DataFrame, states: DataFrame, keys: Sequence[str], time: str, state_col: str
) -> DataFrame:
    """Union events with states and forward-fill the state in time order, avoiding join fan-out."""
    timeline = checkpointed(
        events.withColumn("_is_event", lit(True)).unionByName(
            states.withColumn("_is_event", lit(False)), allowMissingColumns=True
        )
    )
    payload_cols = [name for name in events.columns if name not in (*keys, time)]
    order_by = [time, "_is_event", "_state", *payload_cols]
    state_struct = when(~col("_is_event"), struct("_state"))
    return (
        OrderedGroups(timeline, keys)
        .with_previous(timeline, "_known", state_struct, order_by)
        .filter("_is_event")
        .select(*events.columns, col("_known._state").alias(state_col))
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
