"""Queries checked value by value against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from mensa.plans import (access, catalog, changes, finance, inventory, orders, platform, prices, promotions, quality,
                         recipes)
from mensa.streaming import jobs as streams
from tests.conftest import assert_same, duck

CASES = [
    (prices.price_anomalies_job, prices.PRICE_ANOMALIES_SQL, ["store_id", "sku_id", "price_date"]),
    (prices.default_sku_coverage_job, prices.DEFAULT_SKU_COVERAGE_SQL, ["materials"]),
    (prices.supplier_price_history_job, prices.SUPPLIER_PRICE_HISTORY_SQL, ["sku_id", "supplier_id", "price_date"]),
    (prices.category_price_overview_job, prices.CATEGORY_PRICE_OVERVIEW_SQL, ["category_id"]),
    (prices.price_vs_standard_job, prices.PRICE_VS_STANDARD_SQL, ["store_id", "sku_id", "price_date"]),
    (prices.default_sku_fill_job, prices.DEFAULT_SKU_FILL_SQL, ["product_id"]),
    (inventory.negative_stock_check_job, inventory.NEGATIVE_STOCK_CHECK_SQL, ["transaction_id"]),
    (recipes.bom_cycle_report_job, recipes.BOM_CYCLE_REPORT_SQL, ["product_id"]),
    (recipes.cost_percentage_job, recipes.COST_PERCENTAGE_SQL, ["recipe_id", "line_no"]),
    (recipes.recipe_cost_full_job, recipes.RECIPE_COST_FULL_SQL, ["recipe_id"]),
    (recipes.recipe_cost_check_job, recipes.RECIPE_COST_CHECK_SQL, ["product_id"]),
    (inventory.ledger_before_after_job, inventory.LEDGER_BEFORE_AFTER_SQL, ["transaction_id"]),
    (prices.price_matrix_job, prices.PRICE_MATRIX_SQL, ["sku_id"]),
    (catalog.convert_units_job, catalog.CONVERT_UNITS_SQL, ["recipe_id", "line_no"]),
    (quality.table_counts_job, quality.TABLE_COUNTS_SQL, ["table_name"]),
    (finance.cross_store_comparison_job, finance.CROSS_STORE_COMPARISON_SQL, ["year_month", "product_name"]),
    (finance.cost_variance_analysis_job, finance.COST_VARIANCE_ANALYSIS_SQL, ["month", "store_id", "ingredient_id"]),
    (finance.sales_summary_rollup_job, finance.SALES_SUMMARY_ROLLUP_SQL,
     ["period_type", "period_start", "store_id", "product_id"]),
    (inventory.expiry_alerts_job, inventory.EXPIRY_ALERTS_SQL, ["warehouse_id", "product_id", "batch_number"]),
    (catalog.category_counts_job, catalog.CATEGORY_COUNTS_SQL, ["category_id"]),
    (catalog.store_directory_job, catalog.STORE_DIRECTORY_SQL, ["store_id"]),
    (access.effective_roles_job, access.EFFECTIVE_ROLES_SQL, ["employee_id", "role_code", "scope_type", "scope_id"]),
    (access.accessible_stores_job, access.ACCESSIBLE_STORES_SQL, ["employee_id", "store_id"]),
    (access.product_cost_full_job, access.PRODUCT_COST_FULL_SQL, ["product_id"]),
    (access.product_cost_masked_job, access.PRODUCT_COST_MASKED_SQL, ["product_id"]),
    (access.row_level_sales_filter_job, access.ROW_LEVEL_SALES_FILTER_SQL, ["order_id"]),
    (prices.purchase_price_merge_job, prices.PURCHASE_PRICE_MERGE_SQL, ["store_id", "sku_id", "price_date"]),
    (prices.price_compare_one_day_job, prices.PRICE_COMPARE_ONE_DAY_SQL, ["store_id"]),
    (catalog.product_no_cost_job, catalog.PRODUCT_NO_COST_SQL, ["product_id"]),
    (inventory.ledger_recent_job, inventory.LEDGER_RECENT_SQL, ["warehouse_id", "product_id", "rank"]),
    (platform.platform_metrics_load_job, platform.PLATFORM_METRICS_LOAD_SQL, ["report_date", "store_id", "platform_id"]),
    (platform.platform_monthly_summary_job, platform.PLATFORM_MONTHLY_SUMMARY_SQL,
     ["report_month", "store_id", "platform_id"]),
    (platform.platform_funnel_job, platform.PLATFORM_FUNNEL_SQL, ["report_month", "store_id", "platform_id", "source"]),
    (changes.field_change_history_job, changes.FIELD_CHANGE_HISTORY_SQL, ["order_id", "field_name"]),
    (streams.stream_store_kpi_job, streams.STREAM_STORE_KPI_SQL, ["store_id", "window_start"]),
    (access.product_cost_display_job, access.PRODUCT_COST_DISPLAY_SQL, ["role_code", "product_id"]),
    (access.effective_permissions_job, access.EFFECTIVE_PERMISSIONS_SQL, ["employee_id", "permission_code", "store_id"]),
    (access.recipe_item_cost_full_job, access.RECIPE_ITEM_COST_FULL_SQL, ["recipe_id", "line_no"]),
    (inventory.inventory_ledger_post_job, inventory.INVENTORY_LEDGER_POST_SQL,
     ["warehouse_id", "product_id", "batch_number"]),
    (catalog.normalize_names_job, catalog.NORMALIZE_NAMES_SQL, ["canonical_name"]),
    (catalog.resolve_product_names_job, catalog.RESOLVE_PRODUCT_NAMES_SQL, ["product_name"]),
    (prices.price_change_rate_history_job, prices.PRICE_CHANGE_RATE_HISTORY_SQL,
     ["product_id", "supplier_id", "start_date"]),
    (promotions.promotion_scoring_job, promotions.PROMOTION_SCORING_SQL, ["product_id", "discount_rate"]),
    (quality.sales_staging_migrate_job, quality.SALES_STAGING_MIGRATE_SQL, ["sales_detail_id"]),
    (streams.stream_inventory_job, streams.STREAM_INVENTORY_SQL, ["warehouse_id", "product_id"]),
    (streams.stream_dedup_upsert_job, streams.STREAM_DEDUP_UPSERT_SQL, ["order_id"]),
    (streams.stream_order_totals_job, streams.STREAM_ORDER_TOTALS_SQL, ["order_id"]),
    (streams.stream_sales_cost_job, orders.STREAM_SALES_COST_SQL, ["order_item_id"]),
    (streams.stream_price_alerts_job, prices.STREAM_PRICE_ALERTS_SQL, ["price_id"]),
    (inventory.stock_alerts_job, inventory.STOCK_ALERTS_SQL, ["warehouse_id", "product_id"]),
    (inventory.stock_movement_report_job, inventory.STOCK_MOVEMENT_REPORT_SQL, ["warehouse_id", "product_id", "month"]),
    (prices.sku_base_price_job, prices.SKU_BASE_PRICE_SQL, ["sku_id"]),
]


RATES = ("avg_order_value", "share_of_day", "avg_order_amount", "commission_percentage", "avg_daily_orders",
         "avg_of_daily_order_value", "avg_selling_price", "avg_commission_rate", "standard_cost_rate",
         "actual_cost_rate", "gross_margin_rate")
ORDER_CASES = [
    (orders.sales_channel_analysis_job, orders.SALES_CHANNEL_ANALYSIS_SQL,
     ["store_id", "order_date", "order_type", "sales_channel"]),
    (orders.platform_groupbuy_summary_job, orders.PLATFORM_GROUPBUY_SUMMARY_SQL, ["store_id", "order_date", "platform_type"]),
    (orders.channel_rollup_job, orders.CHANNEL_ROLLUP_SQL, ["sales_channel"]),
    (orders.platform_rollup_job, orders.PLATFORM_ROLLUP_SQL, ["platform_type"]),
    (orders.hourly_profile_job, orders.HOURLY_PROFILE_SQL, ["hour_of_day"]),
    (orders.package_sales_analysis_job, orders.PACKAGE_SALES_ANALYSIS_SQL, ["product_id", "store_id", "order_date"]),
    (orders.monthly_sales_rollup_job, orders.MONTHLY_SALES_ROLLUP_SQL, ["store_name", "product_name", "month"]),
    (orders.order_item_enrich_job, orders.ORDER_ITEM_ENRICH_SQL, ["order_item_id"]),
    (orders.product_sales_ranking_job, orders.PRODUCT_SALES_RANKING_SQL, ["product_id", "store_id", "order_date"]),
    (orders.top_products_job, orders.TOP_PRODUCTS_SQL, ["store_id", "month", "rank"]),
]


@pytest.mark.parametrize("job,sql,keys", ORDER_CASES, ids=[c[0].__name__ for c in ORDER_CASES])
def test_order_query_matches_sql(spark, sf001, job, sql, keys):
    assert_same(job(spark, sf001), duck(sf001).execute(sql).df(), keys, rounded=RATES)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf001, job, sql, keys):
    # Rates rounded to cents from binary doubles may differ by one cent at an
    # exact half between the two engines.
    assert_same(job(spark, sf001), duck(sf001).execute(sql).df(), keys, rounded=("variance_rate", "coverage_rate", "change_rate", "anomaly_rate", "avg_variance_rate",
                         "avg_abs_variance_rate", "cost_percentage", "store1_cost_rate",
                         "store2_cost_rate", "rate_difference", "actual_cost_rate",
                         "revenue_growth_rate", "margin_rate", "standard_cost_rate",
                         "actual_cost_rate", "visit_rate", "purchase_rate", "discounted_price",
                         "projected_cost_rate", "projected_margin", "margin_erosion"))


@pytest.mark.parametrize("job,sql", [(prices.price_anomalies_job, prices.PRICE_ANOMALIES_SQL),
                                     (catalog.store_directory_job, catalog.STORE_DIRECTORY_SQL)])
def test_presentation_order_matches_sql(spark, sf001, job, sql):
    got = [tuple(r) for r in job(spark, sf001).collect()]
    first = duck(sf001).execute(sql).fetchall()
    assert [g[:2] for g in got] == [tuple(e[:2]) for e in first]


@pytest.mark.parametrize("job,sql,keys", [
    (inventory.expiry_alerts_job, inventory.EXPIRY_ALERTS_SQL, ["warehouse_id", "product_id", "batch_number"]),
    (access.accessible_stores_job, access.ACCESSIBLE_STORES_SQL, ["employee_id", "store_id"]),
    (catalog.store_directory_job, catalog.STORE_DIRECTORY_SQL, ["store_id"]),
    (recipes.bom_cycle_report_job, recipes.BOM_CYCLE_REPORT_SQL, ["product_id"]),
    (inventory.negative_stock_check_job, inventory.NEGATIVE_STOCK_CHECK_SQL, ["transaction_id"]),
], ids=["expiry_alerts", "accessible_stores", "store_directory", "bom_cycle_report", "negative_stock_check"])
def test_odd_tables_match_sql(spark, tiny, job, sql, keys):
    odd = tiny.replace("sf0.001", "odd")
    assert_same(job(spark, odd), duck(odd).execute(sql).df(), keys)
