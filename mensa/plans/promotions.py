"""Promotion what-if scoring, group-buy deal performance and KPI targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.functions import rules as R
from mensa.plans.orders import OrderViews
from mensa.plans.recipes import unit_cost_table
from mensa.sources.tables import Tables

# Discount rates (percent) scored for every product.
DISCOUNT_GRID = (5, 10, 15, 20, 25, 30, 40, 50)


def promotion_scoring(product: DataFrame, unit_cost: DataFrame, rates: tuple[int, ...] = DISCOUNT_GRID) -> DataFrame:
    """Score every saleable finished product at every discount rate.

    The rate grid is a literal array exploded per product, so the work is
    one pass over the products.  Decision: projected margin < 30 reject,
    else erosion > 15 revise, else approve; products with no cost get
    'no_cost' and null measures.
    """
    products = product.where((F.col("product_type") == "finished") & F.coalesce("is_active", F.lit(False))
                             & (F.col("selling_price") > 0))
    rows = products.join(unit_cost.select("product_id", "unit_cost"), "product_id", "left").select(
        "product_id", F.col("selling_price").cast("double").alias("p"),
        F.coalesce("unit_cost", F.lit(0.0)).alias("c"),
        F.explode(F.array(*[F.lit(r) for r in rates])).alias("discount_rate"))
    price = F.col("p") * (1 - F.col("discount_rate") / 100.0)
    rows = rows.withColumn("_price", price)
    margin = (F.col("_price") - F.col("c")) / F.col("_price") * 100
    erosion = (F.col("p") - F.col("c")) / F.col("p") * 100 - margin
    has_cost = F.col("c") != 0

    def measure(col: Column) -> Column:
        return F.when(has_cost, col)

    decision = (F.when(~has_cost, "no_cost").when(margin < 30, "reject").when(erosion > 15, "revise")
                .otherwise("approve"))
    # In decimal, so that a price equal to the cost leaves exactly nothing.
    exact_price = F.col("p").cast("decimal(12,2)") * (F.lit(100) - F.col("discount_rate").cast("decimal(5,2)")) / F.lit(100)
    unit_profit = exact_price.cast("decimal(24,10)") - F.col("c").cast("decimal(24,10)")
    return rows.select(
        "product_id", F.col("discount_rate").cast("int"),
        measure(F.round(F.col("_price"), 2)).alias("discounted_price"),
        measure(F.round(F.col("c") / F.col("_price") * 100, 2)).alias("projected_cost_rate"),
        measure(F.round(margin, 2)).alias("projected_margin"),
        measure(F.round(erosion, 2)).alias("margin_erosion"),
        measure(F.when(unit_profit != 0, F.ceil(1000.0 / unit_profit.cast("double")))).try_cast("int").alias("break_even_quantity"),
        decision.alias("decision"))


def groupbuy_deal_performance(completed: DataFrame, as_of: str) -> DataFrame:
    """Group-buy performance per deal, a deal being one platform's group-buy
    offer at one store: launch date, orders, discount given, revenue,
    commission at the platform's rate, net revenue and days since launch.
    Deals carry no stock in the order data, so the sell-out rate is null."""
    gb = completed.where(F.coalesce("is_group_buy", F.lit(False)) & F.col("platform_type").isNotNull())
    agg = gb.groupBy("store_id", "platform_type").agg(
        F.min("order_date").alias("launch_date"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("guest_count").cast("bigint").alias("guest_count"),
        F.sum("subtotal_amount").cast("decimal(20,2)").alias("original_amount"),
        F.sum(F.col("subtotal_amount") - F.col("final_amount")).cast("decimal(20,2)").alias("discount_amount"),
        F.sum("final_amount").cast("decimal(20,2)").alias("revenue"),
        F.max("commission_rate").alias("commission_rate"),
        F.sum("commission_amount").cast("decimal(20,2)").alias("commission"))
    return agg.select(
        F.concat_ws("-", F.col("platform_type"), F.col("store_id").cast("string")).alias("deal_code"),
        "store_id", "platform_type", "launch_date", "order_count", "guest_count", "original_amount",
        "discount_amount", R.pct(F.col("discount_amount"), F.col("original_amount")).alias("discount_rate"),
        F.lit(None).cast("double").alias("sell_out_rate"), "revenue", "commission_rate", "commission",
        (F.col("revenue") - F.col("commission")).cast("decimal(20,2)").alias("net_revenue"),
        F.datediff(F.lit(as_of).cast("date"), F.col("launch_date")).alias("days_since_launch"))


# Monthly store KPIs that have targets; of these, less is better for the ones in LESS_IS_BETTER.
KPIS = ("order_count", "final", "avg_order_value", "per_capita_spending", "discount_rate")
LESS_IS_BETTER = ("discount_rate",)


def kpi_values(monthly: DataFrame) -> DataFrame:
    """The KPIs of the monthly store summary as rows of ``kpi`` and ``value``."""
    each = F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("value")) for k in KPIS])
    return monthly.select("store_id", "month", F.explode(each).alias("k")).select("store_id", "month", "k.*")


def kpi_vs_target(values: DataFrame, targets: DataFrame) -> DataFrame:
    """Each KPI with its target, how far it is off, and a grade; without a usable target there is no grade."""
    rows = values.join(targets, ["store_id", "month", "kpi"], "left").withColumn("variance", F.round(F.col("value") - F.col("target"), 4))
    rows = rows.withColumn("variance_rate", F.round(F.col("variance") / F.when(F.col("target") > 0, F.col("target")) * 100, 2))
    good = F.when(F.col("kpi").isin(*LESS_IS_BETTER), -F.col("variance_rate")).otherwise(F.col("variance_rate"))
    status = (F.when(good >= 10, "excellent").when(good >= 0, "good").when(good >= -10, "normal")
              .when(good >= -20, "warning").when(good.isNotNull(), "critical"))
    return rows.select("store_id", "month", "kpi", "value", "target", "variance", "variance_rate", status.alias("status"))


# --------------------------------------------------------------------------
# jobs over a data folder


def promotion_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return promotion_scoring(t.dim("product"), unit_cost_table(t))


def groupbuy_deal_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return groupbuy_deal_performance(OrderViews(Tables(spark, root)).completed(
        "order_date", "platform_type", "is_group_buy", "guest_count", "subtotal_amount", "final_amount", "commission_rate", "commission_amount"), "2025-12-31")


# --------------------------------------------------------------------------
# reference SQL (DuckDB) used by the tests


def _promotion_scoring_sql() -> str:
    from mensa.plans.recipes import MENU_COST_CTES
    rates = ", ".join(f"({r})" for r in DISCOUNT_GRID)
    return "WITH RECURSIVE " + MENU_COST_CTES + f""",
prods AS (
    SELECT p.product_id, CAST(p.selling_price AS DOUBLE) AS price, COALESCE(u.unit_cost, 0) AS c
    FROM product p LEFT JOIN unit_cost u ON u.product_id = p.product_id
    WHERE p.product_type = 'finished' AND p.is_active AND p.selling_price > 0
),
rates(d) AS (VALUES {rates}),
g AS (SELECT product_id, d, price, c, price * (1 - d / 100.0) AS pp FROM prods, rates)
SELECT product_id, CAST(d AS INTEGER) AS discount_rate,
       CASE WHEN c <> 0 THEN round(pp, 2) END AS discounted_price,
       CASE WHEN c <> 0 THEN round(c / pp * 100, 2) END AS projected_cost_rate,
       CASE WHEN c <> 0 THEN round((pp - c) / pp * 100, 2) END AS projected_margin,
       CASE WHEN c <> 0 THEN round((price - c) / price * 100 - (pp - c) / pp * 100, 2) END AS margin_erosion,
       CASE WHEN c <> 0 AND pp <> c THEN CAST(ceil(1000 / (pp - c)) AS INTEGER) END AS break_even_quantity,
       CASE WHEN c = 0 THEN 'no_cost' WHEN (pp - c) / pp * 100 < 30 THEN 'reject'
            WHEN (price - c) / price * 100 - (pp - c) / pp * 100 > 15 THEN 'revise' ELSE 'approve' END AS decision
FROM g
"""


PROMOTION_SCORING_SQL = _promotion_scoring_sql()
