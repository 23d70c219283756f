"""Registry of the reports and models available from the CLI, keyed by name."""

from tillhouse.models import campaigns, demand, matching, recommendations
from tillhouse.models import customers as customer_models
from tillhouse.reports import (
    baskets,
    customers,
    deliveries,
    estimates,
    integrity,
    loads,
    products,
    sales,
    stores,
    weather,
)

REPORTS = {
    report.__name__: report
    for report in (
        deliveries.drop_file_checks,
        deliveries.batch_backlog,
        deliveries.quality_by_batch,
        deliveries.column_profile,
        deliveries.delivery_drift,
        loads.ledger_reconciliation,
        loads.load_health,
        loads.late_arrivals,
        loads.sales_restatements,
        integrity.cast_failures,
        integrity.key_conflicts,
        integrity.orphan_references,
        integrity.fact_reconciliation,
        integrity.invoice_reconciliation,
        estimates.approx_invoice_rollup,
        estimates.approx_uniqueness_check,
        estimates.approx_line_total_quantiles,
        estimates.approx_dominant_ids,
        estimates.sample_invoices,
        sales.fiscal_sales_rollup,
        sales.campaign_sales,
        sales.match_returns,
        stores.store_sale_spans,
        stores.store_sales_trend,
        stores.store_tier_ranking,
        stores.unusual_store_days,
        stores.employee_sales,
        products.product_changes,
        products.top_products,
        products.cost_of_goods_as_of,
        products.size_sales_and_returns,
        customers.sales_by_customer_group,
        customers.customer_value_scores,
        customers.cohort_retention,
        customers.customer_identity_clusters,
        baskets.basket_pairs,
        baskets.frequent_basket_sets,
        weather.weather_requests,
        weather.weather_daily_rollup,
        weather.fill_weather_gaps,
        weather.sales_by_weather,
        weather.rain_effect_by_store,
        demand.weather_sensitivity,
        demand.forecast_store_demand,
        campaigns.campaign_uplift,
        customer_models.predict_repeat_purchase,
        customer_models.customer_segments,
        recommendations.recommend_products,
        matching.match_similar_customers,
    )
}
