"""Transfers and sales reviews against reference SQL and rows worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from mensa.operators import dedup
from mensa.plans import inventory
from mensa.plans import sales_review as S
from mensa.plans import transfers as T
from tests.conftest import assert_same, data_root, duck

CASES = [
    (inventory.stock_ageing_job, inventory.STOCK_AGEING_SQL, ["transaction_id"]),
    (T.transfer_matching_job, T.TRANSFER_MATCHING_SQL, ["product_id", "out_id", "in_id"]),
    (T.transfer_posting_job, T.TRANSFER_POSTING_SQL, ["transfer_item_id", "transaction_type"]),
    (T.batch_trace_job, T.BATCH_TRACE_SQL, ["product_id", "batch_number", "warehouse_id"]),
    (S.sales_reconciliation_job, S.SALES_RECONCILIATION_SQL, ["store_id", "business_date", "product_id"]),
    (S.discount_episodes_job, S.DISCOUNT_EPISODES_SQL, ["store_id", "product_id", "start_date"]),
    (S.table_occupancy_job, S.TABLE_OCCUPANCY_SQL, ["store_id", "business_date"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_equals_reference_sql(spark, folder, job, sql, keys):
    root = f"{data_root()}/{folder}"
    expected = duck(root).execute(sql).df()
    assert len(expected) > 0
    assert_same(job(spark, root), expected, keys)


def test_transfers_match_oldest_first(spark):
    # Sent 10 and 5, received 4, 8 and 6: three pieces are open at the receiver's end.
    rows = [(1, "transfer_out", -10, 1), (2, "transfer_out", -5, 2), (3, "transfer_in", 4, 3), (4, "transfer_in", 8, 4), (5, "transfer_in", 6, 5), (6, "consume", -9, 6)]
    moves = spark.createDataFrame([(i, 7, kind, datetime.datetime(2025, 1, day), q) for i, kind, q, day in rows],
                                  "transaction_id long, product_id long, transaction_type string, transaction_time timestamp_ntz, quantity int")
    got = {(r.out_id, r.in_id): float(r.quantity) for r in T.transfer_matching(moves.withColumn("quantity", F.col("quantity").cast("decimal(12,3)"))).collect()}
    assert got == {(1, 3): 4, (1, 4): 6, (2, 4): 2, (2, 5): 3, (None, 5): 3}


def test_episodes_end_with_a_gap_but_not_with_a_new_depth(spark):
    # Days 1 to 3 full price, 4 and 5 at two discounts, 6 without sales, 7 discounted and still open.
    days = [(1, 2, 0), (2, 4, 0), (3, 3, None), (4, 6, 1), (5, 9, 5), (7, None, 2)]
    daily = spark.createDataFrame([(1, 2, datetime.date(2025, 1, d), q, disc, 5.0, 10.0, 20.0) for d, q, disc in days],
                                  "store_id long, product_id long, sales_date date, total_quantity int, total_discount int, "
                                  "total_theoretical_cost double, total_revenue double, total_presales double")
    got = sorted(map(tuple, S.discount_episodes(daily).collect()))
    first, second = datetime.date(2025, 1, 4), datetime.date(2025, 1, 7)
    assert got == [(1, 2, first, datetime.date(2025, 1, 5), 2, 7.5, 3.0, 150.0, 25.0), (1, 2, second, second, 1, 0.0, 3.0, -100.0, 25.0)]


def test_tasks_stay_small_on_many_sheet_rows(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 10)
    sheets = spark.range(600).selectExpr(
        "id % 300 AS sales_detail_id", "'S' AS store_code", "'P' AS product_code", "DATE '2025-01-01' AS sales_date",
        "1.00 AS sales_quantity", "5.00 AS product_revenue", "id % 300 = 7 AS is_refunded")
    rows = [r["count"] for r in S.dated_sheet_rows(sheets).groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(rows) == 299 and len(rows) > 30 and max(rows) < 20


def test_reconciliation_leaves_unused_line_columns_in_the_files(spark):
    plan = S.sales_reconciliation_job(spark, f"{data_root()}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    scans = [line.split("Batched")[0] for line in plan.splitlines() if "FileScan" in line and "order_item_id#" in line]
    assert scans and not any(c in line for line in scans for c in ("line_no", "unit_price", "discount_rate", "is_package", "exported_at"))
