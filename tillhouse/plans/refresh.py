"""Incrementally refresh the stored fact table.

Two narrow scans of the staged lines identify the fact rows affected by new loads. Subsequent reads
are pruned to those rows' months in the fact table and to the staged loads containing their days or
invoices. The full fact table is read only if an existing store's or product's attributes change.

Each set of affected keys is first materialized as a working table, so Spark has accurate size
statistics and can broadcast it if it is small enough. Large tables are Bloom-filtered before being
joined to a key set, so shuffle volume scales with the size of the change rather than the table.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, max_by, struct, when

from tillhouse.contracts import TableContract
from tillhouse.contracts.retail import PRODUCTS, STORES, TRANSACTIONS, WEATHER
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.weather import round_coordinate
from tillhouse.operators.changes import DELETED, diff
from tillhouse.operators.joins import join_on_keys, semi_join_any
from tillhouse.operators.sieve import apply_bloom_filter
from tillhouse.operators.versions import current_rows, typed_column, version_order
from tillhouse.plans.serving import (
    FACT_KEY,
    FACT_TABLES,
    FACT_TOTALS,
    enrich_totals,
    publish_fact,
    aggregate_sales,
)
from tillhouse.plans.star import LOCATION_KEY, Star
from tillhouse.session import checkpointed, run_concurrently
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse, get_distinct_months, working_tables

_FACT = FACT_TABLES["time"]
_LINE_KEY = ["trn_invc_id", "line"]
_STORE_ATTRIBUTES = ["str_cntry", "str_city", "str_emply_num", "str_lat", "str_lon"]
_TYPED_COLUMN_SOURCES = {
    "line": "trn_line",
    "weather_date": "trn_date",
    "store_id": "str_id",
    "product_id": "trn_prd_id",
}


def refresh_fact(staging: Store, serving: Warehouse, since: datetime) -> DataFrame:
    """Apply loads at or after ``since`` to a fact table that reflects all earlier loads.

    The update is atomic and its result matches a full rebuild. Returns the changed rows with their
    ``change_type``. The refresh is idempotent, and an earlier ``since`` than necessary is safe.
    """
    star = Star(staging)
    with working_tables(staging.spark) as scratch:
        stores, products, store_days, line_keys = _materialize_all(
            scratch,
            stores=_changed_dimension_ids(
                staging, STORES, "store_id", since, *_STORE_ATTRIBUTES
            ),
            products=_changed_dimension_ids(
                staging, PRODUCTS, "product_id", since, "prd_ctgry"
            ),
            store_days=_store_days_with_new_weather(star, since),
            lines=_reloaded_line_keys(staging, since),
        )

        # Recompute totals where a line has a new version, or its store or product is new.
        new_ids = _drop_empty_key_sets(
            ids.filter("is_new").drop("is_new") for ids in (stores, products)
        )
        summary = _summarize_changes(staging.staged(TRANSACTIONS), line_keys, *new_ids)
        summary = scratch.keep("overview", summary)
        affected = summary.filter("touched is not null")
        affected_days = affected.select("sale_day").distinct()
        recompute_keys, loads = _materialize_all(
            scratch,
            recounted=affected.select("touched.*").distinct(),
            loads=semi_join_any(summary, affected_days).select("created_at").distinct(),
        )
        candidates = _with_typed_columns(
            _find_matching_versions(staging, loads), _TYPED_COLUMN_SOURCES
        )

        # For other rows, the stored totals remain valid; only dimension attributes can change.
        updated_ids = _drop_empty_key_sets(
            ids.filter("not is_new").drop("is_new") for ids in (stores, products)
        )
        days = store_days.select("sale_day").union(affected_days)
        fact = serving.read(
            _FACT, months=None if updated_ids else get_distinct_months(days, "sale_day")
        )
        old_rows, affected_line_keys = _materialize_all(
            scratch,
            old=_filter_by_keys(
                fact.select("*", _sale_day()), recompute_keys, store_days, *updated_ids
            ),
            members=_filter_by_keys(candidates, recompute_keys)
            .select(_LINE_KEY)
            .distinct(),
        )

        unchanged_totals = join_on_keys(
            old_rows, recompute_keys, FACT_KEY, "left_anti"
        ).select(*FACT_KEY, *FACT_TOTALS)
        totals = _recompute_totals(
            staging, affected_line_keys, recompute_keys
        ).unionByName(unchanged_totals)
        required_store_days = (
            old_rows.select(*FACT_KEY)
            .unionByName(recompute_keys)
            .select("store_id", _sale_day())
        )
        new_rows = enrich_totals(totals, required_store_days.distinct(), star)
        changes = checkpointed(diff(old_rows.drop("sale_day"), new_rows, FACT_KEY))

    is_deleted = col("change_type") == "delete"
    upsert_rows = changes.withColumn(DELETED, is_deleted).drop("change_type")
    serving.upsert(_FACT, upsert_rows, FACT_KEY, by_month="weather_date")
    return changes


def refresh_fact_increment(
    spark: SparkSession, location: str, since: datetime = datetime(2024, 3, 15)
) -> DataFrame:
    """Trial run: build the fact table from loads before ``since``, refresh it, return the diff."""
    warehouse = Warehouse.trial(spark, location)
    publish_fact(Star(warehouse, before=since), warehouse)
    return refresh_fact(warehouse, warehouse, since)


def _materialize_all(scratch: Warehouse, **tables: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        scratch.spark, lambda name: scratch.keep(name, tables[name]), tables
    )


def _drop_empty_key_sets(key_sets: Iterable[DataFrame]) -> list[DataFrame]:
    return [keys for keys in key_sets if not keys.isEmpty()]


def _filter_by_keys(df: DataFrame, *key_sets: DataFrame) -> DataFrame:
    """Apply ``semi_join_any`` with a Bloom prefilter, for large tables where few rows match."""
    return semi_join_any(apply_bloom_filter(df, *key_sets), *key_sets)


def _with_typed_columns(staged: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add only the requested ``_TYPED_COLUMN_SOURCES`` columns; casting costs more than reading."""
    requested = [name for name in names if name in _TYPED_COLUMN_SOURCES]
    return staged.withColumns(
        {
            name: typed_column(TRANSACTIONS, _TYPED_COLUMN_SOURCES[name])
            for name in requested
        }
    )


def _find_matching_versions(staging: Store, keys: DataFrame) -> DataFrame:
    """Return staged lines that match one of the distinct ``keys`` on the same-named column."""
    return staging.staged_subset(TRANSACTIONS, lambda df: _filter_by_keys(df, keys))


def _reloaded_line_keys(staging: Store, since: datetime) -> DataFrame:
    new_lines = staging.staged_since(TRANSACTIONS, since)
    return _with_typed_columns(new_lines, _LINE_KEY).select(_LINE_KEY).distinct()


def _changed_dimension_ids(
    staging: Store,
    contract: TableContract,
    name: str,
    since: datetime,
    *tracked_columns: str
) -> DataFrame:
    """Return dimension ids that may have changed from ``since`` on; ``is_new`` flags inserts.

    Loads whose ``tracked_columns`` match the latest version before ``since`` are not changes.
    """
    (key,) = contract.key
    is_new_load = col("created_at") >= timestamp_ntz_literal(since)
    values = struct(*tracked_columns)
    previous = max_by(
        values, when(~is_new_load, struct(*version_order(contract, tracked_columns)))
    )
    matches_previous = [
        agg_fn(when(is_new_load, values)).eqNullSafe(previous)
        for agg_fn in (F.min, F.max)
    ]
    has_changed = bool_or(is_new_load) & ~(matches_previous[0] & matches_previous[1])
    return (
        staging.staged(contract)
        .groupBy(typed_column(contract, key).alias(name))
        .agg(has_changed.alias("changed"), bool_and(is_new_load).alias("is_new"))
        .filter("changed")
        .drop("changed")
    )


def _sale_day() -> Column:
    return col("weather_date").cast("date").alias("sale_day")


def _summarize_changes(staged: DataFrame, *changed_keys: DataFrame) -> DataFrame:
    """Return each load's sale days and, in ``touched``, the fact keys affected by the changes."""
    keyed = _with_typed_columns(
        staged, [name for keys in changed_keys for name in keys.columns]
    )
    versions = _with_typed_columns(_filter_by_keys(keyed, *changed_keys), FACT_KEY)
    affected = versions.select(
        "created_at", _sale_day(), struct(*FACT_KEY).alias("touched")
    )
    days_per_load = _with_typed_columns(staged, ["weather_date"]).select(
        "created_at", _sale_day()
    )
    return affected.unionByName(days_per_load, allowMissingColumns=True).distinct()


def _store_days_with_new_weather(star: Star, since: datetime) -> DataFrame:
    new_weather = star.store.staged_since(WEATHER, since).select(
        col("weather_date").alias("sale_day"),
        *[round_coordinate(col(name)).alias(name) for name in LOCATION_KEY],
    )
    return (
        new_weather.distinct()
        .join(star.stores(), LOCATION_KEY)
        .select("store_id", "sale_day")
    )


def _recompute_totals(
    staging: Store, line_keys: DataFrame, fact_keys: DataFrame
) -> DataFrame:
    """Recompute ``fact_keys`` totals from the current version of each line that ever matched."""
    invoice_versions = _find_matching_versions(
        staging, line_keys.select("trn_invc_id").distinct()
    )
    versions = semi_join_any(
        _with_typed_columns(invoice_versions, _LINE_KEY), line_keys
    )
    renames = {_TYPED_COLUMN_SOURCES[name]: name for name in FACT_KEY}
    required_columns = [*renames, "trn_invc_id", "trn_line_ttl", "trn_qty"]
    lines = current_rows(versions, TRANSACTIONS, required_columns, rescan=False)
    return aggregate_sales(semi_join_any(lines.withColumnsRenamed(renames), fact_keys))
