"""Load monitoring reports: ledger reconciliation, load health, late arrivals and restatements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    datediff,
    explode,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.contracts import TableContract
from tillhouse.contracts.retail import SOURCE_TABLES, TRANSACTIONS
from tillhouse.functions.parsing import finite_or_null
from tillhouse.functions.retail import MONEY_TOTAL_TYPE, total
from tillhouse.operators.joins import join_on_keys
from tillhouse.operators.ordered import exact_median
from tillhouse.operators.stack import union_table_results
from tillhouse.operators.versions import (
    get_latest_by_aggregate,
    get_latest_versions,
    typed_column,
)
from tillhouse.plans.star import Source, open_store
from tillhouse.sources.ledger import FAIL, SUCCESS, read_ledger, filter_successful_loads


def ledger_reconciliation(
    spark: SparkSession,
    source: Source,
    contracts: Sequence[TableContract] = SOURCE_TABLES,
) -> DataFrame:
    """Reconcile each batch's staged row count with the successful loads recorded in the ledger.

    Staging and ledger writes are not atomic, so a crash can leave either without the other.
    ``verdict`` is the first mismatch that applies, or ``ok``.
    """
    store = open_store(spark, source)
    staged_counts = (
        union_table_results(
            contracts, lambda contract: store.staged(contract).select("batch_id")
        )
        .groupBy("table_name", "batch_id")
        .agg(F.count("*").alias("staged_rows"))
    )
    ledger_counts = (
        filter_successful_loads(read_ledger(store))
        .groupBy(
            col("dest_name").alias("table_name"), col("source_name").alias("batch_id")
        )
        .agg(
            F.count("*").alias("successes"),
            F.sum("record_count").alias("recorded_rows"),
        )
    )
    verdict = (
        when(col("successes") == 0, "not_recorded")
        .when(col("staged_rows") == 0, "not_staged")
        .when(~col("recorded_rows").eqNullSafe(col("staged_rows")), "count_differs")
        .when(col("successes") > 1, "loaded_twice")
        .otherwise("ok")
    )
    return (
        staged_counts.join(ledger_counts, ["table_name", "batch_id"], "full")
        .fillna(0, ["staged_rows", "successes"])
        .withColumn("verdict", verdict)
    )


def load_health(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise load attempts, failures, row counts and durations per table and day.

    ``unresolved`` counts the ledger entries whose batch has never loaded successfully.
    """
    day_key = ["dest_name", "load_day"]
    batch_key = ["dest_name", "source_name"]
    succeeded = col("status") == SUCCESS
    entries = read_ledger(open_store(spark, source)).withColumns(
        {
            "load_day": col("created_at").cast("date"),
            "seconds": when(succeeded, finite_or_null(col("duration"))),
        }
    )
    resolved = (
        filter_successful_loads(entries)
        .select(*batch_key, lit(True).alias("resolved"))
        .distinct()
    )
    counts = {
        "attempts": F.count("*"),
        "successes": count_if(succeeded),
        "failures": count_if(col("status") == FAIL),
        "unresolved": count_if(col("resolved").isNull()),
        "rows_loaded": total(when(succeeded, col("record_count"))),
    }
    daily_stats = (
        join_on_keys(entries, resolved, batch_key, "left")
        .groupBy(*day_key)
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max("seconds").alias("max"),
        )
    )
    return join_on_keys(
        daily_stats, exact_median(entries, day_key, "seconds"), day_key, "left"
    ).select(
        *day_key,
        *counts,
        col("median").alias("median_seconds"),
        col("max").alias("max_seconds"),
    )


def late_arrivals(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the lag in days between a line's sale and its first load, per store.

    A lag above one day means the line missed the next daily run. Quantiles are exact and computed
    from each store's lag histogram, whose size is bounded by the date range.
    """
    lines = get_latest_by_aggregate(
        open_store(spark, source).staged(TRANSACTIONS),
        TRANSACTIONS,
        ["str_id", "trn_date"],
        first_loaded_at=F.min("created_at"),
    )
    lag_days = datediff(
        col("first_loaded_at").cast("date"), col("trn_date").cast("date")
    )
    store_window = Window.partitionBy("store_id")
    histogram = (
        lines.groupBy(col("str_id").alias("store_id"), lag_days.alias("lag"))
        .count()
        .dropna(subset=["lag"])
        .withColumn("reached", F.sum("count").over(store_window.orderBy("lag")))
        .withColumn("lines", F.sum("count").over(store_window))
    )

    def get_lag_percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("lines") * percent, col("lag")))

    return histogram.groupBy("store_id").agg(
        F.sum("count").alias("line_count"),
        total(when(col("lag") > 1, col("count"))).alias("late_lines"),
        get_lag_percentile(50).alias("median_lag_days"),
        get_lag_percentile(99).alias("p99_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


def sales_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales per store, sale day and currency as of each load day that changed them.

    A line's latest version per load day is added and its previous version retracted, which avoids
    rebuilding past snapshots. All transaction types and null grouping keys are included. Resends
    and changes that net to zero within a day produce no row. Partitions of both windows hold at
    most one row per load day, however often a line is resent.
    """
    staged = open_store(spark, source).staged(TRANSACTIONS)
    staged = staged.withColumn("load_day", col("created_at").cast("date"))
    value_columns = ["str_id", "trn_date", "trn_crncy", "trn_line_ttl", "trn_qty"]
    required_columns = [*TRANSACTIONS.key, "load_day", *value_columns]
    store_id, sale_time, currency, amount, quantity = (
        typed_column(TRANSACTIONS, name) for name in value_columns
    )
    dimensions = {
        "store_id": store_id,
        "sale_day": sale_time.cast("date"),
        "currency": currency,
    }
    measures = {"line_count": lit(1), "sales_total": amount, "quantity_total": quantity}

    line = struct(
        *[value.alias(name) for name, value in (dimensions | measures).items()]
    )
    previous_version = lag("line").over(
        Window.partitionBy(*TRANSACTIONS.key).orderBy("load_day")
    )
    deltas = (
        get_latest_versions(staged, TRANSACTIONS, required_columns, per=["load_day"])
        .withColumn("line", line)
        .withColumn("moves", create_map(lit(1), "line", lit(-1), previous_version))
        .select("load_day", explode("moves").alias("sign", "line"))
        .select("load_day", col("sign").cast("long"), "line.*")
        .dropna(subset=["line_count"])
        .groupBy(*dimensions, "load_day")
        .agg(*[total(col("sign") * col(name)).alias(name) for name in measures])
        .filter("line_count != 0 or sales_total != 0 or quantity_total != 0")
    )
    cumulative_window = Window.partitionBy(*dimensions).orderBy("load_day")
    return deltas.select(
        *dimensions,
        "load_day",
        row_number().over(cumulative_window).alias("revision"),
        *[F.sum(name).over(cumulative_window).alias(name) for name in measures],
        col("sales_total").cast(MONEY_TOTAL_TYPE).alias("sales_change"),
    ).withColumn("sales_total", col("sales_total").cast(MONEY_TOTAL_TYPE))
