"""Dual cost-rate finance against SQL oracles and worked examples."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from mensa.plans import finance
from tests.conftest import assert_same, duck

RATES = ("actual_discount_rate", "standard_cost_rate", "actual_cost_rate", "cost_rate_variance",
         "standard_gross_margin_rate", "actual_gross_margin_rate", "margin_erosion_rate")
COSTS = ("total_theoretical_cost",)


def test_dual_cost_rate_daily(spark, sf001):
    assert_same(finance.dual_cost_rate_daily_job(spark, sf001),
                duck(sf001).execute(finance.DUAL_COST_RATE_DAILY_SQL).df(),
                ["store_id", "sales_date", "product_id"], rounded=RATES + COSTS)


def test_row_cost_rates(spark, sf001):
    assert_same(finance.row_cost_rates_job(spark, sf001), duck(sf001).execute(finance.ROW_COST_RATES_SQL).df(),
                ["sales_detail_id"], tol=1e-6)


def test_monthly_report_and_brands(spark, sf001):
    con = duck(sf001)
    report = finance.monthly_dual_cost_report_job(spark, sf001)
    assert_same(report, con.execute(finance.MONTHLY_DUAL_COST_REPORT_SQL).df(), ["product_id"], rounded=RATES)
    erosion = [r.margin_erosion_rate for r in report.collect() if r.margin_erosion_rate is not None]
    assert erosion == sorted(erosion, reverse=True)
    assert_same(finance.cross_brand_comparison_job(spark, sf001),
                con.execute(finance.CROSS_BRAND_COMPARISON_SQL).df(), ["brand_id", "product_id"],
                rounded=("avg_standard_cost_rate", "avg_actual_cost_rate", "avg_actual_gross_margin_rate"))


def test_ingredient_cost_summary(spark, sf001):
    assert_same(finance.ingredient_cost_summary_job(spark, sf001),
                duck(sf001).execute(finance.INGREDIENT_COST_SUMMARY_SQL).df(),
                ["month", "store_id", "ingredient_id"], tol=1e-4)


def test_worked_dual_rate_example(spark):
    # qty 10, presales 500, discount 50, revenue 450, cost 200 -> 40.00 %, 44.44 %, gap 4.44
    rows = spark.createDataFrame(
        [(1, 1, "2025-01-01", 7, Decimal("10.00"), Decimal("500.00"), Decimal("50.00"), Decimal("450.00"),
          Decimal("200.00"))],
        "sales_detail_id long, store_id long, sales_date string, product_id long, sales_quantity decimal(10,2), "
        "presales_amount decimal(10,2), product_discount decimal(10,2), product_revenue decimal(10,2), "
        "cost decimal(12,2)").withColumn("sales_date", F.to_date("sales_date"))
    r = finance.dual_cost_rate_daily(rows).collect()[0]
    assert (r.standard_cost_rate, r.actual_cost_rate, r.cost_rate_variance) == (40.0, 44.44, 4.44)
    assert (r.standard_gross_margin_rate, r.actual_gross_margin_rate, r.margin_erosion_rate) == (60.0, 55.56, 4.44)
    assert r.actual_discount_rate == 10.0


def test_summary_rollup_all_stores_equal_sum_of_stores(spark, sf001):
    cube = finance.sales_summary_rollup_job(spark, sf001)
    per_store = (cube.where(F.col("store_id").isNotNull())
                 .groupBy("period_type", "period_start", "product_id").agg(F.sum("revenue").alias("s")))
    total = cube.where(F.col("store_id").isNull()).select("period_type", "period_start", "product_id", "revenue")
    joined = per_store.join(total, ["period_type", "period_start", "product_id"], "full_outer")
    assert joined.where(~F.col("s").eqNullSafe(F.col("revenue"))).count() == 0
    week_starts = cube.where(F.col("period_type") == "week").select(F.dayofweek("period_start").alias("d")).distinct()
    assert [r.d for r in week_starts.collect()] == [2]


def summary_rows(spark, values):
    return spark.createDataFrame(values, "sales_date string, store_id long, product_id long, sales_quantity int, product_revenue int").select(
        F.to_date("sales_date").alias("sales_date"), "store_id", "product_id", F.col("sales_quantity").cast("decimal(10,2)"),
        F.lit(None).cast("decimal(10,2)").alias("presales_amount"), F.col("product_revenue").cast("decimal(10,2)"), F.lit(1).cast("decimal(12,2)").alias("cost"))


def test_summary_rollup_grows_on_the_period_before(spark):
    # Store 1 sells on a Sunday, twice on the Monday after it and a month later, store 2 on that Monday without a revenue.
    rows = summary_rows(spark, [("2025-03-30", 1, 7, 1, 10), ("2025-03-31", 1, 7, 2, 15), ("2025-03-31", 1, 7, 2, 15), ("2025-03-31", 2, 7, 4, None), ("2025-04-30", 1, 7, 1, 20)])
    got = {(r.period_type, str(r.period_start), r.store_id): (int(r.quantity), r.presales, r.revenue and int(r.revenue), int(r.cost), r.revenue_growth_rate)
           for r in finance.sales_summary_rollup(rows).collect()}
    one = {("day", "2025-03-30"): (1, None, 10, 1, None), ("day", "2025-03-31"): (4, None, 30, 2, 200.0), ("day", "2025-04-30"): (1, None, 20, 1, None),
           ("week", "2025-03-24"): (1, None, 10, 1, None), ("week", "2025-03-31"): (4, None, 30, 2, 200.0), ("week", "2025-04-28"): (1, None, 20, 1, None),
           ("month", "2025-03-01"): (5, None, 40, 3, None), ("month", "2025-04-01"): (1, None, 20, 1, -50.0)}
    two = {("day", "2025-03-31"): (4, None, None, 1, None), ("week", "2025-03-31"): (4, None, None, 1, None), ("month", "2025-03-01"): (4, None, None, 1, None)}
    every = one | {("day", "2025-03-31"): (8, None, 30, 3, 200.0), ("week", "2025-03-31"): (8, None, 30, 3, 200.0), ("month", "2025-03-01"): (9, None, 40, 4, None)}
    assert got == {(*period, store): v for store, level in ((1, one), (2, two), (None, every)) for period, v in level.items()}
    assert finance.sales_summary_rollup(rows.limit(0)).count() == 0


def test_summary_rollup_shuffles_days_only(spark):
    # A day becomes a week and a month after the last shuffle, and one shuffle serves sums and growth.
    rows = summary_rows(spark, [("2025-03-30", 1, 7, 1, 10)])
    plan = finance.sales_summary_rollup(rows)._jdf.queryExecution().executedPlan().toString()
    before, _, after = plan.partition("Exchange")
    assert "Generate" in before and "Window" in before
    assert "Generate" not in after and "Window" not in after
