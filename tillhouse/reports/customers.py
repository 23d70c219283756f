"""Customer reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    month,
    when,
    year,
)

from tillhouse.contracts.retail import CUSTOMERS
from tillhouse.functions.dates import age_in_years
from tillhouse.functions.retail import SALE, age_band, money_total, total
from tillhouse.functions.text import valid_email_or_null, valid_phone_or_null
from tillhouse.operators.components import (
    connected_components,
    build_star_edges,
    with_cluster,
)
from tillhouse.operators.joins import join_on_keys
from tillhouse.operators.ordered import compute_rank_offsets
from tillhouse.plans.star import Source, open_star
from tillhouse.session import checkpointed, run_concurrently

SCORE_STEPS = 5


def sales_by_customer_group(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by category and customer country, gender and age band on the sale date.

    Sales to unknown customers are included with a null country and ``unknown`` gender and age
    band, but do not contribute to ``customer_count``.
    """
    star = open_star(spark, source)
    customers = star.current(
        CUSTOMERS, "cstmr_id", "cstmr_cntry", "cstmr_gender", "cstmr_birthdate"
    )
    age = age_in_years(col("cstmr_birthdate"), col("sale_day"))
    gender = col("cstmr_gender")
    is_valid_gender = gender.isin(*CUSTOMERS.field("cstmr_gender").allowed_values)
    return (
        star.sales("cstmr_id", "product_id", "sale_day", "trn_qty")
        .join(star.products(), "product_id")
        .join(customers.withColumn("known_id", col("cstmr_id")), "cstmr_id", "left")
        .groupBy(
            col("cstmr_cntry").alias("customer_country"),
            when(is_valid_gender, gender).otherwise("unknown").alias("gender"),
            age_band(age).alias("age_band"),
            "product_category",
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("known_id").alias("customer_count"),
            total("trn_qty").alias("quantity_total"),
        )
    )


def customer_value_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute RFM scores from 1 to 5 for recency, frequency and net spend within each currency.

    Each score is the customer's quintile within the currency; ties get the same score and 5 is
    best. One currency can hold a large share of all customers, so ranking avoids sorting them in
    a single window partition.
    """
    is_sale = col("trn_type") == SALE
    required_columns = ["cstmr_id", "currency", "trn_invc_id", "sale_day"]
    customers = checkpointed(
        open_star(spark, source)
        .lines(*required_columns, "trn_type", "trn_line_ttl")
        .dropna(subset=required_columns)
        .groupBy("cstmr_id", "currency")
        .agg(
            F.max(when(is_sale, col("sale_day"))).alias("last_sale_day"),
            count_distinct(when(is_sale, col("trn_invc_id"))).alias("invoices"),
            money_total("trn_line_ttl").alias("net_spend"),
        )
        .filter(col("invoices") > 0)
    )
    score_by_metric = {
        "last_sale_day": "recency_score",
        "invoices": "frequency_score",
        "net_spend": "spend_score",
    }
    rank_offsets = run_concurrently(
        spark,
        lambda metric: compute_rank_offsets(
            customers, ["currency"], metric, score_by_metric[metric]
        ),
        score_by_metric,
    )
    ranked = join_on_keys(
        customers, customers.groupBy("currency").count(), ["currency"]
    )
    for metric, offsets in zip(score_by_metric, rank_offsets):
        ranked = join_on_keys(ranked, offsets, ["currency", metric])
    scores = [
        expr(f"1 + {SCORE_STEPS} * {score} div count").cast("int").alias(score)
        for score in score_by_metric.values()
    ]
    return ranked.select(*customers.columns, *scores)


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    Each customer's set of active months is bounded by the date range and is partially aggregated
    before the shuffle.
    """
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = (year("month") - year("cohort_month")) * 12 + (
        month("month") - month("cohort_month")
    )
    return (
        open_star(spark, source)
        .sales("cstmr_id", "sale_month")
        .dropna()
        .groupBy("cstmr_id")
        .agg(collect_set("sale_month").alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Map each customer to the minimum id transitively linked by shared emails or phone numbers.

    This identifies duplicate registrations. Only current contacts that match exactly after
    normalization are linked, so a store's own phone number links every customer who gave it.
    ``match_similar_customers`` is stricter about shared contacts and tolerates typos.
    """
    customers = checkpointed(
        open_star(spark, source)
        .current(CUSTOMERS, "cstmr_id", "cstmr_email", "cstmr_tel")
        .dropna(subset=["cstmr_id"])
        .select(
            "cstmr_id",
            valid_email_or_null(col("cstmr_email")).alias("email"),
            valid_phone_or_null(col("cstmr_tel")).alias("phone"),
        )
    )
    # Emails contain an @ and phone numbers do not, so they can share a column without collisions.
    contacts = customers.select(
        "cstmr_id", explode(array("email", "phone")).alias("contact")
    )
    components = connected_components(
        build_star_edges(contacts.dropna(), ["contact"], "cstmr_id")
    )
    return with_cluster(customers.select("cstmr_id"), "cstmr_id", components)
