"""POS order conformance and operating KPIs against SQL oracles."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mensa.operators import dedup
from mensa.plans import orders
from tests.conftest import assert_same, duck

ROUNDED = ("avg_dining_minutes", "avg_guests", "per_capita_spending", "avg_order_value", "table_turnover_rate",
           "discount_rate", "avg_order_amount", "share_of_day")


def test_pos_order_import(spark, sf001):
    assert_same(orders.pos_order_import_job(spark, sf001), duck(sf001).execute(orders.POS_ORDER_IMPORT_SQL).df(),
                ["order_id"])


def test_store_daily_operations(spark, sf001):
    assert_same(orders.store_daily_operations_job(spark, sf001),
                duck(sf001).execute(orders.STORE_DAILY_OPERATIONS_SQL).df(), ["store_id", "order_date"],
                rounded=ROUNDED)


def test_payment_channel_analysis(spark, sf001):
    assert_same(orders.payment_channel_analysis_job(spark, sf001),
                duck(sf001).execute(orders.PAYMENT_CHANNEL_ANALYSIS_SQL).df(),
                ["store_id", "order_date", "payment_method"], rounded=ROUNDED)


def test_hourly_and_monthly(spark, sf001):
    con = duck(sf001)
    assert_same(orders.hourly_sales_distribution_job(spark, sf001),
                con.execute(orders.HOURLY_SALES_DISTRIBUTION_SQL).df(), ["store_id", "order_date", "hour_of_day"],
                rounded=ROUNDED)
    assert_same(orders.monthly_summary_job(spark, sf001), con.execute(orders.MONTHLY_SUMMARY_SQL).df(),
                ["store_id", "month"], rounded=ROUNDED)


def test_waiter_performance(spark, sf001):
    assert_same(orders.waiter_performance_job(spark, sf001), duck(sf001).execute(orders.WAITER_PERFORMANCE_SQL).df(),
                ["waiter_id", "store_id", "order_date"], rounded=ROUNDED + ("avg_dining_minutes",))


def test_odd_tables_import(spark, tiny):
    odd = tiny.replace("sf0.001", "odd")
    assert_same(orders.pos_order_import_job(spark, odd), duck(odd).execute(orders.POS_ORDER_IMPORT_SQL).df(),
                ["order_id"])
    assert_same(orders.store_daily_operations_job(spark, odd),
                duck(odd).execute(orders.STORE_DAILY_OPERATIONS_SQL).df(), ["store_id", "order_date"],
                rounded=ROUNDED)


@pytest.mark.parametrize("name", ["orders", "lines"])
def test_tasks_stay_small_on_large_tables(spark, monkeypatch, name):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 10)
    ids = spark.range(600).select((F.col("id") % 300).alias("order_id"), F.lit("2025-01-01").cast("timestamp").alias("exported_at"))
    if name == "orders":
        got = orders.latest_orders(ids)
    else:
        product = spark.createDataFrame([(1, "A", "dish", Decimal("5"))], "product_id long, product_code string, product_type string, selling_price decimal(10,2)")
        got = orders.known_product_lines(ids.selectExpr(
            "order_id AS order_item_id", "order_id", "1 AS line_no", "'A' AS product_code", "1.00 AS quantity", "5.00 AS unit_price",
            "0.0 AS discount_rate", "5.00 AS actual_price", "false AS is_package", "exported_at"), F.broadcast(product))
    rows = [r["count"] for r in got.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(rows) == 300 and len(rows) > 30 and max(rows) < 20


def test_lines_carry_only_what_is_wanted(spark):
    product = spark.createDataFrame([(1, "A", "dish", Decimal("5")), (2, "B", "dish", None)], "product_id long, product_code string, product_type string, selling_price decimal(10,2)")
    # Line 1 comes twice, 2 and 3 differ in their ids only, 4 has no amounts and 5 and 6 no known product.
    rows = [(1, "A", 2, 5, 4), (1, "A", 2, 5, 4), (2, "B", 1, 3, 3), (3, "B", 1, 3, 3), (4, "A", None, None, None), (5, "C", 1, 1, 1), (6, None, 1, 1, 1)]
    items = spark.createDataFrame(rows, "order_item_id long, product_code string, quantity int, unit_price int, actual_price int").selectExpr(
        "order_item_id", "7L AS order_id", "1 AS line_no", "product_code", "CAST(quantity AS decimal(10,2)) AS quantity", "CAST(unit_price AS decimal(10,2)) AS unit_price",
        "CAST(NULL AS decimal(5,4)) AS discount_rate", "CAST(actual_price AS decimal(10,2)) AS actual_price", "false AS is_package", "TIMESTAMP '2025-01-01' AS exported_at")
    wanted = ("product_id", "line_subtotal", "line_discount", "line_total")
    got = orders.known_product_lines(items, product, wanted=wanted)
    assert got.columns == list(wanted)
    order = lambda r: tuple((v is not None, v) for v in r)
    assert sorted(map(tuple, got.collect()), key=order) == [(1, None, None, None), (1, 10, 0, 8), (2, 3, 0, 3), (2, 3, 0, 3)]
    every = orders.known_product_lines(items, product)
    assert every.columns == list(orders.AMOUNT_LINE_COLUMNS)
    assert every.select(*wanted).exceptAll(got).count() == 0 and every.count() == 4


def scanned(df, key):
    """What the plan reads from the files of the table that has the column ``key``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("Batched")[0] for line in plan.splitlines() if "FileScan" in line and f"{key}#" in line]


def test_product_ranking_leaves_unused_line_columns_in_the_files(spark, sf001):
    found = scanned(orders.product_sales_ranking_job(spark, sf001), "order_item_id")
    assert found and not any(c in line for line in found for c in ("line_no", "is_package", "exported_at"))


def test_order_dates_leave_the_time_behind(spark, sf001):
    headers = orders.conform_headers(spark.read.parquet(f"{sf001}/sales_order.parquet"), ("order_id", "order_date"))
    _, _, before_shuffle = headers._jdf.queryExecution().executedPlan().toString().partition("Exchange")
    assert "cast(order_datetime" in before_shuffle


def test_narrow_lines_keep_their_tasks(spark, monkeypatch):
    # Merged by their bytes, these few rows would all go to one task.
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 100)
    rows = spark.range(400).withColumnRenamed("id", "order_id")
    tasks = lambda df: df.groupBy(F.spark_partition_id()).count().count()
    assert tasks(dedup.spread_by(rows, "order_id", 400, narrow=True)) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks(dedup.spread_by(rows, "order_id", 100, narrow=True)) == tasks(dedup.spread_by(rows, "order_id", 400)) == 1
