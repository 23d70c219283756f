"""Estimate the uplift in units sold from discount campaigns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    some,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tillhouse.contracts.retail import DISCOUNTS
from tillhouse.functions.retail import total
from tillhouse.functions.weather import rain_band, temperature_band
from tillhouse.models.rates import RateModel, factors
from tillhouse.operators.joins import join_on_keys
from tillhouse.plans.star import Source, Star, open_star
from tillhouse.reports.sales import (
    CATEGORY_KEY,
    CATEGORY_DAY_KEY,
    join_active_campaigns,
    numbered_campaigns,
)
from tillhouse.session import checkpointed

_BANDS = ["temperature_band", "rain_band"]

NO_CONTROL_REASON = "its shelves never sold without a campaign around that time"


def campaign_uplift(
    spark: SparkSession, source: Source, control_window_days: int = 365
) -> DataFrame:
    """Estimate each campaign's incremental units, controlling for weather, weekday and season.

    A *shelf* is a category and sub-category pair. A Poisson baseline model is fitted to
    non-promoted shelf days using the open stores, the weekday, the week, and shelf-specific
    temperature and rain effects. A week in which every shelf was promoted follows the trend of
    neighboring weeks. For promoted days the model predicts ``expected_units``, and ``extra_units``
    is actual minus expected.

    A shelf day has no control unless the shelf also had non-promoted sales within
    ``control_window_days``. Without a control, its units are reported as ``unmeasured_units`` and
    excluded from the other metrics. A campaign with only such days has null estimates, with the
    reason in ``no_estimate``.

    A shelf day is attributed to overlapping campaigns in proportion to their discounts, or equally
    if none is positive, so the metrics are additive. ``standard_error`` combines the sampling
    variance of the promoted days with model uncertainty, which grows with the distance from a week
    that has a control; an effect within two standard errors is not significant. The estimate is
    causal only if campaign timing is not confounded by something the model omits, such as a demand
    peak that coincides with the campaign.
    """
    star = open_star(spark, source)
    campaigns = numbered_campaigns(star)
    cells = _shelf_days_by_weather(star)
    shares = _campaign_shares(cells, campaigns)
    promoted = shares.select(*CATEGORY_DAY_KEY, lit(True).alias("promoted")).distinct()
    shelf_window = Window.partitionBy(*CATEGORY_KEY).orderBy(unix_date("sale_day"))
    control_window = shelf_window.rangeBetween(
        -control_window_days, control_window_days
    )
    is_control = ~col("promoted") & (col("count") > 0)
    cells = checkpointed(
        join_on_keys(cells, promoted, CATEGORY_DAY_KEY, "left")
        .fillna(False, ["promoted"])
        .withColumn("factors", _model_factors())
        .withColumn("measured", some(is_control).over(control_window))
    )

    model = RateModel(
        cells.filter("measured and not promoted"), trend=_week_trend_levels(cells)
    )
    cells = checkpointed(model.with_expected(cells))
    dispersion = _estimate_dispersion(cells.filter("measured and not promoted"))
    share = col("share")
    has_control = col("measured")
    attributed = join_on_keys(cells, shares, CATEGORY_DAY_KEY).withColumns(
        {
            "units": share * col("count"),
            "expected": when(has_control, share * col("expected")),
        }
    )
    variances = model.variances(attributed.filter(has_control), "campaign", dispersion)

    units = col("units")
    expected = col("expected")
    metrics = {
        "shelf_days": count_distinct(struct(*CATEGORY_DAY_KEY)),
        "actual_units": total(when(has_control, units)),
        "unmeasured_units": total(when(~has_control, units)),
        "expected_units": F.sum(expected),
        "extra_units": F.sum(units - expected),
        "standard_error": sqrt(
            F.sum(share * expected) * dispersion + F.max("model_variance")
        ),
    }
    effects = (
        attributed.join(variances, "campaign", "left")
        .groupBy("campaign")
        .agg(*[F.round(metric, 2).alias(name) for name, metric in metrics.items()])
    )
    has_no_shelf_days = col("shelf_days").isNull()
    return (
        campaigns.join(effects, "campaign", "left")
        .withColumns(
            {name: when(has_no_shelf_days, 0).otherwise(col(name)) for name in metrics}
        )
        .select(*DISCOUNTS.columns, *metrics)
        .withColumn("uplift", try_divide("extra_units", "expected_units"))
        .withColumn("no_estimate", when(col("extra_units").isNull(), NO_CONTROL_REASON))
    )


def _week_trend_levels(cells: DataFrame) -> dict[str, float]:
    """Map each trading week's factor level to its time in weeks since the Unix epoch."""
    week_start = trunc("sale_day", "week")
    return dict(
        cells.select(factors(week=week_start)[0], unix_date(week_start) / 7)
        .distinct()
        .collect()
    )


def _estimate_dispersion(controls: DataFrame) -> float:
    """Estimate the Poisson overdispersion factor from shelf-day residuals, with a minimum of 1."""
    daily_residuals = controls.groupBy(*CATEGORY_DAY_KEY).agg(
        F.sum(col("count") - col("expected")).alias("surprise"),
        F.sum("expected").alias("expected"),
    )
    dispersion = try_divide(F.sum(F.pow("surprise", 2)), F.sum("expected"))
    return daily_residuals.agg(greatest(dispersion, lit(1.0))).first()[0]


def _campaign_shares(cells: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute each campaign's attribution ``share`` of every shelf day that it covers."""
    discount = greatest(col("dscnt_value").cast("double"), lit(0.0))
    shelf_day_window = Window.partitionBy(*CATEGORY_DAY_KEY)
    discount_share = try_divide(discount, F.sum(discount).over(shelf_day_window))
    share = coalesce(discount_share, 1 / count("*").over(shelf_day_window))
    active = join_active_campaigns(
        cells.select(*CATEGORY_DAY_KEY).distinct(), campaigns
    )
    return checkpointed(
        active.select(*CATEGORY_DAY_KEY, "campaign", share.alias("share"))
    )


def _shelf_days_by_weather(star: Star) -> DataFrame:
    """Aggregate units sold (``count``) by shelf, day and weather band, including zero counts.

    ``exposure`` is proportional to the shelf's typical sales in the stores with that weather.
    Stores and shelves are included on the chain's trading days from their first sale to their last.
    """

    def with_weather_bands(store_days: DataFrame) -> DataFrame:
        return star.with_weather(store_days.join(star.stores(), "store_id")).select(
            *store_days.columns,
            temperature_band(col("temperature_avg")).alias("temperature_band"),
            rain_band(col("precipitation")).alias("rain_band"),
        )

    def build_daily_baseline(*keys: str) -> DataFrame:
        date_range = sequence(F.min("sale_day"), F.max("sale_day"))
        return (
            daily_sales.groupBy(*keys)
            .agg(date_range.alias("days"), F.sum("count").alias("units"))
            .select(*keys, "units", explode("days").alias("sale_day"))
            .join(daily_sales.select("sale_day").distinct(), "sale_day")
            .withColumn(
                "usual", col("units") / count("*").over(Window.partitionBy(*keys))
            )
        )

    daily_sales = checkpointed(
        with_weather_bands(
            star.sales("store_id", "sale_day", "product_id", "trn_qty")
            .filter(isnotnull("sale_day") & (col("trn_qty") > 0))
            .join(star.products(), "product_id")
            .groupBy("store_id", *CATEGORY_DAY_KEY)
            .agg(F.sum("trn_qty").alias("count"))
        )
    )
    open_stores = (
        with_weather_bands(build_daily_baseline("store_id"))
        .groupBy("sale_day", *_BANDS)
        .agg(F.sum("usual").alias("trade"))
    )
    grid = build_daily_baseline(*CATEGORY_KEY).join(open_stores, "sale_day")
    return checkpointed(
        grid.withColumn("exposure", col("usual") * col("trade"))
        .unionByName(daily_sales, allowMissingColumns=True)
        .groupBy(*CATEGORY_DAY_KEY, *_BANDS)
        .agg(F.sum("count").alias("count"), F.sum("exposure").alias("exposure"))
        .fillna(0, ["count"])
    )


def _model_factors() -> Column:
    day = col("sale_day")
    sub_category = col("product_sub_category")
    return factors(
        weekday=weekday(day),
        week=trunc(day, "week"),
        shelf=concat_ws("/", *CATEGORY_KEY),
        temperature=concat_ws("/", sub_category, "temperature_band"),
        rain=concat_ws("/", sub_category, "rain_band"),
    )
