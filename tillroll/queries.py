"""Registry of named queries and jobs. A query maps a session and a source to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import (
    audits,
    baskets,
    business,
    customers,
    inventory,
    menu,
    quality,
    rush,
    sketches,
    stores,
)
from tillroll.models import anomalies, forecast, recommendations, retention, segments
from tillroll.plans import (
    corrections,
    deletes,
    erasure,
    exports,
    inserts,
    intake,
    layout,
    lifecycle,
    loading,
    migration,
    renumbering,
    signups,
    tickets,
)
from tillroll.sources.tables import Source
from tillroll.streaming import ingest, sales, visits
from tillroll.streaming.job import LiveJob
from tillroll.synthetic import stand_ins

Query = Callable[[SparkSession, Source], DataFrame]

# Read-only queries.
REPORTS = (
    business.revenue_per_store,
    business.top_customers,
    business.most_popular_item,
    business.average_order_value,
    business.busiest_hours,
    business.table_row_counts,
    audits.audit_database,
    audits.table_checksums,
    audits.reconcile_order_totals,
    audits.double_submitted_orders,
    baskets.item_pair_affinity,
    baskets.frequent_item_sets,
    baskets.approx_frequent_baskets,
    customers.find_customer_orders,
    customers.customer_order_history,
    customers.customer_value_scores,
    customers.cohort_retention,
    customers.duplicate_account_groups,
    inventory.ingredient_daily_usage,
    inventory.ingredient_stock_cover,
    inventory.ingredient_customer_reach,
    menu.item_price_history,
    menu.revenue_at_current_prices,
    menu.menu_reach_selection,
    menu.item_price_elasticity,
    quality.check_required_values,
    quality.check_primary_keys,
    quality.check_unique_values,
    quality.check_foreign_keys,
    quality.check_value_domains,
    sketches.approx_order_value_percentiles,
    sketches.approx_store_overlap,
    stores.daily_store_sales,
    stores.sales_rollup,
    stores.top_items_per_store,
    stores.top_customers_per_store,
    stores.store_hour_profile,
    rush.store_peak_rush,
    anomalies.unusual_order_scores,
    deletes.blocked_deletes,
    migration.document_lines_with_defaults,
)

# Models trained on the orders. Each takes a metrics directory as a third argument.
MODELS = (
    forecast.forecast_store_orders,
    recommendations.recommend_menu_items,
    retention.predict_customer_return,
    segments.segment_customers,
)

# Queries that publish datasets. Each takes an output directory as a third argument.
PUBLICATIONS = (
    sketches.approx_distinct_customers,
    exports.publish_business_report,
    exports.dashboard_sales_extract,
    exports.masked_customer_export,
    exports.export_order_receipts,
    migration.migrate_document_customers,
    tickets.validate_order_batches,
)

# Jobs that run against their own scratch database.
DRY_RUNS = (
    corrections.backfill_order_totals,
    corrections.update_order_totals,
    corrections.update_menu_prices,
    deletes.delete_orders_cascade,
    deletes.delete_customers_keep_orders,
    deletes.delete_menu_items,
    deletes.apply_delete_requests,
    erasure.erase_customer_data,
    exports.sample_consistent_subset,
    inserts.bulk_append,
    intake.take_in_feeds,
    layout.write_clustered_facts,
    layout.write_lookup_tables,
    lifecycle.deploy_schema,
    lifecycle.reset_database,
    lifecycle.truncate_with_dependents,
    loading.populate_database,
    loading.load_dataset,
    loading.salvage_dataset,
    renumbering.reload_with_fresh_keys,
    renumbering.merge_duplicate_accounts,
    migration.migrate_order_documents,
    signups.append_customer_batches,
    signups.upsert_customers,
    tickets.load_new_orders,
)

# Queries that replay the pending feeds through a streaming job.
REPLAYS = (
    ingest.stream_order_ingest,
    ingest.stream_order_totals,
    ingest.stream_customer_signups,
    sales.refresh_daily_sales,
    sales.stream_revenue_per_store,
    sales.stream_top_customers,
    sales.stream_popular_items,
    sales.stream_hourly_orders,
    visits.stream_customer_visits,
)

# Synthetic data generators.
SYNTHETIC_DATA_QUERIES = (
    stand_ins.generate_stores,
    stand_ins.generate_ingredients,
    stand_ins.generate_menu_items,
    stand_ins.generate_customers,
    stand_ins.generate_recipes,
    stand_ins.generate_orders,
    stand_ins.generate_order_items,
)

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        *REPORTS,
        *MODELS,
        *PUBLICATIONS,
        *DRY_RUNS,
        *REPLAYS,
        *SYNTHETIC_DATA_QUERIES,
    )
}

# Long-running jobs that consume the feeds continuously.
STREAMING_JOBS: dict[str, type[LiveJob]] = {
    "order_ingest": ingest.OrderIngest,
    "order_totals": ingest.OrderTotals,
    "customer_signups": ingest.CustomerSignups,
    "daily_sales": sales.DailySales,
    "revenue_per_store": sales.RevenuePerStore,
    "top_customers": sales.TopCustomers,
    "popular_items": sales.PopularItems,
    "hourly_orders": sales.HourlyOrders,
    "customer_visits": visits.CustomerVisits,
}
