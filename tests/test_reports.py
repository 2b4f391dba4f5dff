"""Reports whose output is set by their purpose: profit, promotion effect,
KPI grades and group-buy deals, checked on built rows and by consistency
with other queries."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mensa.plans import finance, orders, promotions
from mensa.plans.orders import OrderViews
from mensa.sources.tables import Tables

D = datetime.date
SALES_COLS = ("store_id long, store_brand_id long, sales_date date, presales_amount decimal(10,2), "
              "product_discount decimal(10,2), product_revenue decimal(10,2), cost decimal(12,2), "
              "sales_quantity decimal(10,2)")


def _sales(spark, rows):
    return spark.createDataFrame(
        [(s, b, d, Decimal(p), Decimal(k), Decimal(r), Decimal(c), Decimal(q)) for s, b, d, p, k, r, c, q in rows],
        SALES_COLS)


def test_profit_report_levels_and_net_profit(spark):
    rows = _sales(spark, [(1, 10, D(2025, 1, 3), "100", "10", "90", "30", "1"),
                          (1, 10, D(2025, 1, 9), "50", "0", "50", "20", "1"),
                          (2, 10, D(2025, 1, 5), "200", "20", "180", "60", "2"),
                          (3, 20, D(2025, 2, 1), "80", "0", "80", "40", "1")])
    costs = spark.createDataFrame([(D(2025, 1, 1), 1, Decimal("10"), Decimal("20"), Decimal("5"))],
                                  "month date, store_id long, labour_cost decimal(20,2), rent_cost decimal(20,2), "
                                  "utility_cost decimal(20,2)")
    got = {(r.month, r.brand_id, r.store_id, r.report_level): r for r in finance.profit_report(rows, costs).collect()}
    s1 = got[(D(2025, 1, 1), 10, 1, "store")]
    assert (float(s1.net_revenue), float(s1.cost), float(s1.gross_profit), float(s1.net_profit)) == (140, 50, 90, 55)
    assert s1.gross_margin_rate == round(90 / 140 * 100, 2) and s1.net_margin_rate == round(55 / 140 * 100, 2)
    brand = got[(D(2025, 1, 1), 10, None, "brand")]
    assert float(brand.net_revenue) == 320 and float(brand.gross_profit) == 210 and float(brand.net_profit) == 175
    chain = got[(D(2025, 1, 1), None, None, "chain")]
    assert float(chain.net_revenue) == 320
    assert (D(2025, 2, 1), None, None, "chain") in got and len(got) == 4 + 3
    unknown = got[(D(2025, 1, 1), 10, 2, "store")]
    assert unknown.labour_cost is None and unknown.net_profit is None


def test_profit_report_on_tables_sums_up(spark, sf001):
    out = finance.profit_report_job(spark, sf001)
    store = out.where(F.col("report_level") == "store").groupBy("month").agg(F.sum("net_revenue").alias("s"))
    chain = out.where(F.col("report_level") == "chain").select("month", "net_revenue")
    assert store.join(chain, "month").where(F.col("s") != F.col("net_revenue")).count() == 0
    assert out.where(F.col("report_level") == "chain").count() == chain.select("month").distinct().count()


def test_promotion_effect_bands_and_gap(spark):
    rows = _sales(spark, [(1, 1, D(2025, 1, 1), "100", "0", "100", "40", "1"),
                          (1, 1, D(2025, 1, 1), "100", "5", "95", "40", "1"),
                          (1, 1, D(2025, 1, 1), "100", "25", "75", "40", "1"),
                          (1, 1, D(2025, 1, 1), "0", "0", "0", "0", "1")])
    got = {r.promotion_type: r for r in finance.promotion_effect(rows).collect()}
    assert set(got) == {"no_discount", "light", "deep", "unknown"}
    base = got["no_discount"].actual_gross_margin_rate
    assert base == 60.0
    assert got["deep"].actual_gross_margin_rate == round((75 - 40) / 75 * 100, 2)
    assert got["deep"].margin_gap_vs_no_discount == round(got["deep"].actual_gross_margin_rate - base, 2)
    assert got["no_discount"].margin_gap_vs_no_discount == 0.0


def test_kpi_grades(spark):
    month = "2025-03"
    values = [("final", 110.0, 100.0), ("order_count", 99.0, 100.0), ("avg_order_value", 85.0, 100.0), ("discount_rate", 12.5, 10.0), ("per_capita_spending", 50.0, None)]
    kpis = spark.createDataFrame([(1, month, k, v) for k, v, _ in values], "store_id long, month string, kpi string, value double")
    targets = spark.createDataFrame([(1, month, k, t) for k, _, t in values], "store_id long, month string, kpi string, target double")
    got = {r.kpi: (r.variance_rate, r.status) for r in promotions.kpi_vs_target(kpis, targets).collect()}
    assert got == {"final": (10.0, "excellent"), "order_count": (-1.0, "normal"), "avg_order_value": (-15.0, "warning"),
                   "discount_rate": (25.0, "critical"), "per_capita_spending": (None, None)}


def test_groupbuy_deals_match_daily_platform_summary(spark, sf001):
    t = Tables(spark, sf001)
    completed = OrderViews(t).completed()
    deals = promotions.groupbuy_deal_performance(completed, "2025-12-31")
    daily = orders.platform_groupbuy_summary(completed).groupBy("store_id", "platform_type").agg(
        F.sum("order_count").alias("n"), F.sum("total_revenue").alias("r"), F.sum("commission").alias("c"))
    joined = deals.join(daily, ["store_id", "platform_type"], "full_outer")
    assert joined.where(F.col("deal_code").isNull() | F.col("n").isNull()).count() == 0
    assert joined.where((F.col("order_count") != F.col("n")) | (F.col("revenue") != F.col("r"))
                        | (F.col("commission") != F.col("c"))).count() == 0
    assert deals.where(F.col("days_since_launch") < 0).count() == 0
    assert deals.where(F.col("original_amount") - F.col("discount_amount") != F.col("revenue")).count() == 0


@pytest.mark.parametrize("rate,expected", [(None, "unknown"), (0.0, "no_discount"), (9.99, "light"),
                                           (10.0, "moderate"), (29.99, "deep"), (30.0, "clearance")])
def test_promotion_type_bands(spark, rate, expected):
    df = spark.createDataFrame([(rate,)], "r double")
    assert df.select(finance.promotion_type(F.col("r")).alias("t")).first().t == expected
