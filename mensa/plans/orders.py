"""POS orders: import, line costing and the operating KPI views.

Order headers are exported repeatedly; the latest export of each order wins.
Lines are de-duplicated by id, resolved to products by exact code, costed
against the unit cost table and summed into order totals.  Every KPI view is
an aggregation over the conformed orders (one row per order), so distinct
order counts are plain counts and need no extra shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mensa.functions import rules as R
from mensa.operators.dedup import distinct_by, latest_by, spread_by
from mensa.operators.stage import stage
from mensa.plans.recipes import MENU_COST_CTES, current_recipe_of, unit_cost_table
from mensa.session import new_output_path
from mensa.sources.tables import Tables, bounded_broadcast

# --------------------------------------------------------------------------
# conformance


# Columns of a conformed order.
CONFORMED_COLUMNS = (
    "order_id", "order_code", "store_id", "order_date", "order_datetime", "order_type", "sales_channel", "platform_type",
    "payment_method", "order_status", "guest_count", "table_number", "waiter_id", "is_group_buy", "manual_discount",
    "coupon_discount", "membership_discount", "rounding_amount", "subtotal_amount", "discount_amount", "final_amount",
    "dining_minutes", "commission_rate", "commission_amount", "order_type_label", "channel_label", "payment_label")
# Those that come from the order's lines.
TOTAL_COLUMNS = ("subtotal_amount", "discount_amount", "final_amount", "commission_amount")
# Header columns that others are derived from.
HEADER_SOURCES = {
    "order_date": ("order_datetime",), "order_type": ("order_type_label",), "sales_channel": ("channel_label",),
    "platform_type": ("channel_label",), "commission_rate": ("channel_label",), "payment_method": ("payment_label",),
    "dining_minutes": ("seat_time", "leave_time")}


def latest_orders(sales_order: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per order id: its latest export (rows tied there are copies).
    Only ``columns`` (default: all) travel through the shuffle."""
    rows = sales_order if columns is None else sales_order.select(*columns)
    return latest_by(spread_by(rows, "order_id", sales_order.count()), "order_id", "exported_at")


# Columns of a line with amounts.
AMOUNT_LINE_COLUMNS = (
    "order_item_id", "order_id", "line_no", "product_id", "product_code", "product_type", "selling_price", "quantity", "unit_price",
    "discount_rate", "actual_price", "is_package", "exported_at", "line_subtotal", "line_discount", "line_total")
# Columns of the POS line that others are derived from; those of the product come with its code.
LINE_SOURCES = {
    "product_id": (), "product_type": (), "selling_price": (), "line_subtotal": ("quantity", "unit_price"),
    "line_discount": ("quantity", "unit_price", "discount_rate"), "line_total": ("quantity", "actual_price")}


def line_amounts(items: DataFrame, product: DataFrame, wanted: Sequence[str] = AMOUNT_LINE_COLUMNS) -> DataFrame:
    """The ``wanted`` columns of lines whose product code exactly equals a
    product's, with line amounts: subtotal = qty x unit price, discount =
    subtotal x rate (null rate = 0), total = qty x charged price; all rounded
    to cents."""
    prod = product.select("product_id", "product_code", F.col("product_type"),
                          F.col("selling_price"))
    lines = items.join(prod, "product_code")
    subtotal = F.round(F.col("quantity") * F.col("unit_price"), 2)
    amounts = {
        "line_subtotal": subtotal,
        "line_discount": F.round(subtotal * F.coalesce(F.col("discount_rate"), F.lit(0)), 2),
        "line_total": F.round(F.col("quantity") * F.col("actual_price"), 2),
    }
    return lines.select(*[amounts[c].cast("decimal(20,2)").alias(c) if c in amounts else c for c in wanted])


def known_product_lines(items: DataFrame, product: DataFrame, orders: DataFrame | None = None,
                        wanted: Sequence[str] = AMOUNT_LINE_COLUMNS) -> DataFrame:
    """The ``wanted`` columns of distinct lines (repeated ids are copies) of known products, with amounts.

    Only what these columns are derived from travels through the shuffle.
    Lines of unknown products, and of other orders than the given ones, are
    dropped before the shuffle.  Lines are
    clustered by order before the copies are removed: an order holds a
    handful of lines, so no partition is hot, and the one shuffle then
    serves the de-duplication, the order totals and the join to the order
    headers, which all key on the order."""
    sources = dict.fromkeys(["order_item_id", "order_id", "product_code", *[s for c in wanted for s in LINE_SOURCES.get(c, (c,))]])
    known = items.select(*sources).join(product.select("product_code"), "product_code", "left_semi")
    if orders is not None:
        known = known.join(orders.select("order_id"), "order_id", "left_semi")
    spread = spread_by(known, "order_id", items.count(), narrow=tuple(wanted) != AMOUNT_LINE_COLUMNS)
    return line_amounts(distinct_by(spread, "order_item_id"), product, wanted)


def unknown_product_lines(items: DataFrame, product: DataFrame) -> DataFrame:
    """Distinct lines whose product code matches no product (quarantine).
    The anti-join runs first, so only unknown lines reach the shuffle."""
    unknown = items.join(product.select("product_code"), "product_code", "left_anti")
    return distinct_by(unknown, "order_item_id")


def order_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        F.sum("line_subtotal").alias("subtotal_amount"),
        F.sum("line_discount").alias("discount_amount"),
        F.sum("line_total").alias("final_amount"),
        F.count(F.lit(1)).alias("line_count"))


def conform_headers(orders: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Latest order versions with mapped labels and dining minutes.

    Of the ``wanted`` columns, those from the lines are left out.  Only what the
    others are derived from travels through the shuffle."""
    names = [c for c in wanted if c not in TOTAL_COLUMNS]
    if "commission_amount" in wanted and "commission_rate" not in names:
        names.append("commission_rate")
    sources = dict.fromkeys(["order_id", "exported_at", *[s for c in names for s in HEADER_SOURCES.get(c, (c,))]])
    if "order_date" in names and "order_datetime" not in names:  # the date alone takes less room
        orders = orders.withColumn("order_datetime", F.to_date("order_datetime"))
    platform = R.platform_type(F.col("channel_label"))
    derived = {
        "order_date": F.to_date("order_datetime"),
        "order_type": R.order_type(F.col("order_type_label")),
        "sales_channel": R.sales_channel(F.col("channel_label")),
        "platform_type": platform,
        "commission_rate": R.commission_rate(platform),
        "payment_method": R.payment_method(F.col("payment_label")),
        "order_status": R.clean_status(F.col("order_status")),
        "dining_minutes": R.dining_minutes(F.col("seat_time"), F.col("leave_time")),
    }
    return latest_orders(orders, tuple(sources)).select(*[derived.get(c, F.col(c)).alias(c) for c in names])


def with_totals(headers: DataFrame, lines: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """The ``wanted`` columns of orders: totals from their lines (0 without lines) and the platform's commission."""
    amounts = {c: F.coalesce(F.col(c), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
               for c in ("subtotal_amount", "discount_amount", "final_amount")}
    amounts["commission_amount"] = F.round(amounts["final_amount"] * F.col("commission_rate"), 2).cast("decimal(20,2)")
    return headers.join(order_totals(lines), "order_id", "left").select(*[amounts.get(c, F.col(c)).alias(c) for c in wanted])


def conform_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Latest order versions with mapped labels, totals, dining minutes and platform commission."""
    return with_totals(conform_headers(orders, CONFORMED_COLUMNS), lines, CONFORMED_COLUMNS)


POS_ORDER_COLUMNS = ("order_id", "store_id", "order_date", "order_type", "sales_channel",
                     "platform_type", "payment_method", "order_status", "guest_count",
                     "subtotal_amount", "discount_amount", "final_amount", "dining_minutes",
                     "commission_rate", "commission_amount")


def defaulted_labels(conformed: DataFrame) -> DataFrame:
    """Labels that fell into a default value, counted per column and label."""
    t = F.trim(F.col("order_type_label"))
    order_type_default = ~F.coalesce(t.isin("堂食", "外卖", "外带", "自取"), F.lit(False))
    channel_default = F.col("sales_channel") == "store"
    payment_default = F.col("payment_method") == "other"
    rows = F.explode(F.array(
        F.when(order_type_default, F.struct(F.lit("order_type").alias("column_name"),
                                            F.col("order_type_label").alias("label"))),
        F.when(channel_default, F.struct(F.lit("sales_channel").alias("column_name"),
                                         F.col("channel_label").alias("label"))),
        F.when(payment_default, F.struct(F.lit("payment_method").alias("column_name"),
                                         F.col("payment_label").alias("label"))),
    ))
    return (conformed.select(rows.alias("d")).where(F.col("d").isNotNull())
            .groupBy(F.col("d.column_name").alias("column_name"), F.col("d.label").alias("label"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def enrich_lines(lines: DataFrame, recipe_of: DataFrame, unit_cost: DataFrame) -> DataFrame:
    """Attach the product's current recipe, theoretical cost and both rates."""
    costed = lines.join(recipe_of, "product_id", "left").join(
        unit_cost.select("product_id", "unit_cost"), "product_id", "left")
    cost = F.when(F.col("recipe_id").isNotNull(), R.line_cost(F.col("quantity"), F.col("unit_cost")))
    return costed.withColumn("theoretical_cost", cost).withColumns({
        "standard_cost_rate": F.when(F.col("line_subtotal") > 0,
                                     R.pct(F.col("theoretical_cost"), F.col("line_subtotal"))),
        "actual_cost_rate": F.when(F.col("line_total") > 0,
                                   R.pct(F.col("theoretical_cost"), F.col("line_total"))),
    })


ENRICHED_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "line_subtotal",
                    "line_discount", "line_total", "recipe_id", "theoretical_cost",
                    "standard_cost_rate", "actual_cost_rate")


# --------------------------------------------------------------------------
# shared inputs of the KPI views


class OrderViews:
    """Conformed orders and lines of one data folder, built lazily."""

    def __init__(self, t: Tables):
        self.t = t

    def lines(self, orders: DataFrame | None = None, wanted: Sequence[str] = AMOUNT_LINE_COLUMNS) -> DataFrame:
        return known_product_lines(self.t.sales_order_item, self.t.dim("product"), orders, wanted)

    def completed(self, *wanted: str, where: Column | None = None) -> DataFrame:
        """Completed orders of known stores with the ``wanted`` conformed columns (default: all).

        ``where`` chooses orders by their header columns; only the lines of
        those are then summed."""
        names = tuple(dict.fromkeys(("order_id", "store_id", "order_status", *(wanted or CONFORMED_COLUMNS))))
        stores = self.t.dim("store", self.t.store.select("store_id", "store_name", "brand_id"))
        orders, chosen = conform_headers(self.t.sales_order, names).where(F.col("order_status") == "completed"), None
        if where is not None:
            orders = stage(orders.where(where), "chosen_orders")
            chosen = bounded_broadcast(orders.select("order_id"), orders.count())
        if set(names) & set(TOTAL_COLUMNS):
            orders = with_totals(orders, self.lines(chosen), names)
        return orders.join(stores, "store_id")

    def enriched(self, wanted: Sequence[str] = AMOUNT_LINE_COLUMNS) -> DataFrame:
        t = self.t
        recipe_of = t.dim("product", current_recipe_of(t.recipe_line))
        return enrich_lines(self.lines(wanted=wanted), recipe_of, unit_cost_table(t))

    def completed_lines(self, wanted: Sequence[str] = AMOUNT_LINE_COLUMNS) -> DataFrame:
        """Costed lines of completed orders with the order's store and date, and of the line's own columns the ``wanted`` ones."""
        heads = self.completed("order_date").select("order_id", "store_id", "order_date")
        return self.enriched(wanted).join(heads, "order_id")


def _avg(col: Column) -> Column:
    """Mean (nulls skipped) from an exact sum and count, rounded to 2."""
    return R.ratio(F.sum(col), F.count(col))


def _sum_money(col: str | Column) -> Column:
    return F.sum(col).cast("decimal(20,2)")


# --------------------------------------------------------------------------
# KPI views


def store_daily_operations(completed: DataFrame) -> DataFrame:
    dine_in = F.col("order_type") == "dine_in"
    final = F.sum("final_amount")
    commission = F.coalesce(F.sum("commission_amount"), F.lit(0)).cast("decimal(20,2)")
    agg = completed.groupBy("store_id", "order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("guest_count").cast("bigint").alias("guest_count"),
        F.countDistinct(F.when(dine_in, F.col("table_number"))).cast("bigint").alias("table_count"),
        _avg(F.when(dine_in, F.col("dining_minutes"))).alias("avg_dining_minutes"),
        _avg(F.col("guest_count")).alias("avg_guests"),
        R.ratio(final, F.sum("guest_count")).alias("per_capita_spending"),
        _avg(F.col("final_amount")).alias("avg_order_value"),
        F.count_if(dine_in).alias("_dine_in"),
        _sum_money("subtotal_amount").alias("presales"),
        final.cast("decimal(20,2)").alias("final"),
        _sum_money("discount_amount").alias("discount"),
        R.pct(F.sum("discount_amount"), F.sum("subtotal_amount")).alias("discount_rate"),
        _sum_money("manual_discount").alias("manual"),
        _sum_money("coupon_discount").alias("coupon"),
        _sum_money("membership_discount").alias("membership"),
        _sum_money("rounding_amount").alias("rounding"),
        F.count_if(dine_in).cast("bigint").alias("dine_in_orders"),
        F.count_if(F.col("order_type") == "takeout").cast("bigint").alias("takeout_orders"),
        F.count_if(F.col("order_type") == "delivery").cast("bigint").alias("delivery_orders"),
        F.count_if(F.coalesce("is_group_buy", F.lit(False))).cast("bigint").alias("groupbuy_orders"),
        F.coalesce(F.sum(F.when(F.coalesce("is_group_buy", F.lit(False)), F.col("final_amount"))),
                   F.lit(0)).cast("decimal(20,2)").alias("groupbuy_revenue"),
        commission.alias("commission"),
    )
    return agg.select(
        "store_id", "order_date", "order_count", "guest_count", "table_count",
        "avg_dining_minutes", "avg_guests", "per_capita_spending", "avg_order_value",
        R.ratio(F.col("_dine_in"), F.col("table_count")).alias("table_turnover_rate"),
        "presales", "final", "discount", "discount_rate", "manual", "coupon", "membership",
        "rounding", "dine_in_orders", "takeout_orders", "delivery_orders", "groupbuy_orders",
        "groupbuy_revenue", "commission",
        (F.col("final") - F.col("commission")).cast("decimal(20,2)").alias("net_revenue"),
    )


def _share_of_day(amount: str) -> Column:
    day_total = F.sum(amount).over(Window.partitionBy("store_id", "order_date"))
    return R.pct(F.col(amount), day_total)


def payment_channel_analysis(completed: DataFrame) -> DataFrame:
    agg = completed.groupBy("store_id", "order_date", "payment_method").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        _sum_money("final_amount").alias("total_amount"),
        _avg(F.col("final_amount")).alias("avg_order_amount"))
    return agg.withColumn("share_of_day", _share_of_day("total_amount"))


def sales_channel_analysis(completed: DataFrame) -> DataFrame:
    agg = completed.groupBy("store_id", "order_date", "order_type", "sales_channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("guest_count").cast("bigint").alias("guest_count"),
        _sum_money("subtotal_amount").alias("presales"),
        _sum_money("final_amount").alias("final"),
        _avg(F.col("final_amount")).alias("avg_order_value"),
        F.coalesce(F.sum("commission_amount"), F.lit(0)).cast("decimal(20,2)").alias("commission"))
    return agg.select(
        "store_id", "order_date", "order_type", "sales_channel", "order_count", "guest_count",
        "presales", "final", "avg_order_value", "commission",
        (F.col("final") - F.col("commission")).cast("decimal(20,2)").alias("net_revenue"),
        _share_of_day("final").alias("share_of_day"))


def platform_groupbuy_summary(completed: DataFrame) -> DataFrame:
    gb = completed.where(F.coalesce("is_group_buy", F.lit(False)) & F.col("platform_type").isNotNull())
    agg = gb.groupBy("store_id", "order_date", "platform_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        _sum_money("final_amount").alias("total_revenue"),
        _avg(F.col("final_amount")).alias("avg_order_amount"),
        R.ratio(F.sum("commission_rate"), F.count("commission_rate"), None).alias("avg_commission_rate"),
        _sum_money("commission_amount").alias("commission"))
    return agg.select(
        "store_id", "order_date", "platform_type", "order_count", "total_revenue",
        "avg_order_amount", "avg_commission_rate", "commission",
        (F.col("total_revenue") - F.col("commission")).cast("decimal(20,2)").alias("net_revenue"),
        R.pct(F.col("commission"), F.col("total_revenue")).alias("commission_percentage"))


def product_sales_ranking(completed_lines: DataFrame) -> DataFrame:
    agg = completed_lines.groupBy("product_id", "store_id", "order_date").agg(
        F.sum("quantity").cast("decimal(20,2)").alias("total_quantity"),
        _sum_money("line_subtotal").alias("presales"),
        _sum_money("line_total").alias("final"),
        _sum_money("line_discount").alias("discount"),
        _sum_money("theoretical_cost").alias("theoretical_cost"),
        F.countDistinct("order_id").cast("bigint").alias("order_count"))
    profit = (F.col("final") - F.col("theoretical_cost")).cast("decimal(20,2)")
    return agg.select(
        "product_id", "store_id", "order_date", "total_quantity", "presales", "final", "discount",
        "theoretical_cost",
        R.pct(F.col("theoretical_cost"), F.col("presales")).alias("standard_cost_rate"),
        R.pct(F.col("theoretical_cost"), F.col("final")).alias("actual_cost_rate"),
        profit.alias("gross_profit"),
        R.pct(profit, F.col("final")).alias("gross_margin_rate"),
        "order_count")


def top_products(completed_lines: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the highest gross margin rate per store and month."""
    month = F.trunc("order_date", "month").alias("month")
    agg = completed_lines.groupBy("store_id", month, "product_id").agg(
        _sum_money("line_total").alias("final"),
        F.sum("theoretical_cost").alias("_cost"))
    rate = R.pct(F.col("final") - F.col("_cost"), F.col("final"))
    ranked = agg.withColumn("gross_margin_rate", rate).withColumn(
        "rank", F.row_number().over(Window.partitionBy("store_id", "month").orderBy(
            F.col("gross_margin_rate").desc_nulls_last(), F.col("product_id"))))
    return ranked.where(F.col("rank") <= k).select(
        "store_id", "month", F.col("rank").cast("int"), "product_id", "final", "gross_margin_rate")


def hourly_sales_distribution(completed: DataFrame) -> DataFrame:
    return completed.groupBy("store_id", "order_date",
                             F.hour("order_datetime").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("guest_count").cast("bigint").alias("guest_count"),
        _sum_money("final_amount").alias("total_revenue"),
        _avg(F.col("final_amount")).alias("avg_order_amount"))


def hourly_profile(hourly: DataFrame, store_id: int, start: str, end: str) -> DataFrame:
    rows = hourly.where((F.col("store_id") == store_id)
                        & F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    agg = rows.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("guest_count").cast("bigint").alias("guest_count"),
        _sum_money("total_revenue").alias("total_revenue"))
    return agg.select("hour_of_day", "days", "order_count", "guest_count", "total_revenue",
                      R.ratio(F.col("order_count"), F.col("days")).alias("avg_daily_orders"),
                      R.ratio(F.col("total_revenue"), F.col("order_count")).alias("avg_order_amount"))


def waiter_names(staff_role: DataFrame) -> DataFrame:
    """Each employee's name from the row with the latest effective date
    (ties: smallest role code)."""
    picked = staff_role.groupBy("employee_id").agg(
        F.min_by("employee_name", F.struct(
            (-F.unix_date("effective_date")).alias("d"), F.col("role_code").alias("r"))).alias("waiter_name"))
    return picked.withColumnRenamed("employee_id", "waiter_id")


def waiter_performance(completed: DataFrame, names: DataFrame) -> DataFrame:
    agg = completed.groupBy("waiter_id", "store_id", "order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("guest_count").cast("bigint").alias("guest_count"),
        _sum_money("final_amount").alias("total_revenue"),
        _avg(F.col("final_amount")).alias("avg_order_value"),
        _avg(F.col("dining_minutes")).alias("avg_dining_minutes"))
    return agg.join(names, "waiter_id", "left").select(
        "waiter_id", "store_id", "order_date", "waiter_name", "order_count", "guest_count",
        "total_revenue", "avg_order_value", "avg_dining_minutes")


def package_sales_analysis(completed_lines: DataFrame) -> DataFrame:
    pk = completed_lines.where(F.coalesce("is_package", F.lit(False))
                               & (F.col("product_type") == "package"))
    return pk.groupBy("product_id", "store_id", "order_date").agg(
        F.sum("quantity").cast("decimal(20,2)").alias("total_quantity"),
        _sum_money("line_total").alias("total_revenue"),
        _avg(F.col("actual_price")).alias("avg_selling_price"),
        F.first("selling_price").alias("standard_selling_price"),
        _sum_money("line_discount").alias("total_discount"),
        F.countDistinct("order_id").cast("bigint").alias("order_count"))


def monthly_summary(completed: DataFrame) -> DataFrame:
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    final = F.sum("final_amount")
    agg = completed.groupBy("store_id", month).agg(
        F.countDistinct("order_date").cast("bigint").alias("operating_days"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("guest_count").cast("bigint").alias("guest_count"),
        _sum_money("subtotal_amount").alias("presales"),
        final.cast("decimal(20,2)").alias("final"),
        _sum_money("discount_amount").alias("discount"),
        _avg(F.col("final_amount")).alias("avg_order_value"),
        R.ratio(final, F.sum("guest_count")).alias("per_capita_spending"),
        R.pct(F.sum("discount_amount"), F.sum("subtotal_amount")).alias("discount_rate"),
        F.coalesce(F.sum("commission_amount"), F.lit(0)).cast("decimal(20,2)").alias("commission"))
    return agg.withColumn("net_revenue", (F.col("final") - F.col("commission")).cast("decimal(20,2)"))


def channel_rollup(channel_daily: DataFrame, start: str, end: str) -> DataFrame:
    rows = channel_daily.where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.groupBy("sales_channel").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("guest_count").cast("bigint").alias("guest_count"),
        _sum_money("final").alias("final"),
        _sum_money("commission").alias("commission"),
        _sum_money("net_revenue").alias("net_revenue"),
        F.round(F.avg("avg_order_value"), 2).alias("avg_of_daily_order_value"))


def platform_rollup(platform_daily: DataFrame, start: str) -> DataFrame:
    rows = platform_daily.where(F.col("order_date") >= F.lit(start).cast("date"))
    return rows.groupBy("platform_type").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        _sum_money("total_revenue").alias("total_revenue"),
        _sum_money("commission").alias("commission"),
        _sum_money("net_revenue").alias("net_revenue"),
        F.avg("avg_commission_rate").cast("double").alias("avg_commission_rate"))


def monthly_sales_rollup(orders: DataFrame, lines: DataFrame, store: DataFrame, product: DataFrame) -> DataFrame:
    heads = latest_orders(orders, ("order_id", "store_id", "order_datetime", "exported_at")).drop("exported_at")
    joined = (lines.join(heads, "order_id")
              .join(store.select("store_id", "store_name"), "store_id")
              .join(product.select("product_id", "product_name"), "product_id"))
    return joined.groupBy("store_name", "product_name",
                          F.trunc(F.to_date("order_datetime"), "month").alias("month")).agg(
        F.sum("quantity").cast("decimal(20,2)").alias("total_quantity"),
        _sum_money("line_total").alias("total_revenue"))


# --------------------------------------------------------------------------
# jobs over a data folder


def pos_order_import_job(spark: SparkSession, root: str) -> DataFrame:
    """Import POS orders: writes conformed orders and lines, the quarantined
    lines and the defaulted-label report; returns the conformed orders."""
    t = Tables(spark, root)
    v = OrderViews(t)
    lines_path = new_output_path(spark, "sales_order_item")
    v.lines().write.mode("error").parquet(lines_path)
    orders_path = new_output_path(spark, "sales_order")
    conform_orders(t.sales_order, spark.read.parquet(lines_path)).write.mode("error").parquet(orders_path)
    conformed = spark.read.parquet(orders_path)
    unknown_product_lines(t.sales_order_item, t.dim("product")).write.mode("error").parquet(
        new_output_path(spark, "sales_order_item_quarantine"))
    defaulted_labels(conformed).write.mode("error").parquet(new_output_path(spark, "defaulted_labels"))
    return conformed.select(*POS_ORDER_COLUMNS)


def order_item_enrich_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    unknown_product_lines(t.sales_order_item, t.dim("product")).write.mode("error").parquet(
        new_output_path(spark, "order_item_quarantine"))
    return OrderViews(t).enriched().select(*ENRICHED_COLUMNS)


def store_daily_operations_job(spark: SparkSession, root: str) -> DataFrame:
    return store_daily_operations(OrderViews(Tables(spark, root)).completed(
        "order_date", "order_type", "guest_count", "table_number", "dining_minutes", "is_group_buy", "manual_discount", "coupon_discount", "membership_discount", "rounding_amount", "subtotal_amount", "discount_amount", "final_amount", "commission_amount"))


def payment_channel_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_channel_analysis(OrderViews(Tables(spark, root)).completed(
        "order_date", "payment_method", "final_amount"))


def sales_channel_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_channel_analysis(OrderViews(Tables(spark, root)).completed(
        "order_date", "order_type", "sales_channel", "guest_count", "subtotal_amount", "final_amount", "commission_amount"))


def platform_groupbuy_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return platform_groupbuy_summary(OrderViews(Tables(spark, root)).completed(
        "order_date", "platform_type", "is_group_buy", "final_amount", "commission_rate", "commission_amount"))


def product_sales_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    wanted = ("order_id", "product_id", "quantity", "line_subtotal", "line_discount", "line_total")
    return product_sales_ranking(OrderViews(Tables(spark, root)).completed_lines(wanted))


def top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products(OrderViews(Tables(spark, root)).completed_lines())


def hourly_sales_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_sales_distribution(OrderViews(Tables(spark, root)).completed(
        "order_date", "order_datetime", "guest_count", "final_amount"))


def hourly_profile_job(spark: SparkSession, root: str) -> DataFrame:
    hourly = hourly_sales_distribution(OrderViews(Tables(spark, root)).completed(
        "order_date", "order_datetime", "guest_count", "final_amount", where=(F.col("store_id") == 1) & F.col("order_date").between("2025-11-01", "2025-11-30")))
    return hourly_profile(hourly, 1, "2025-11-01", "2025-11-30")


def waiter_performance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = t.dim("staff_role", waiter_names(t.staff_role))
    return waiter_performance(OrderViews(t).completed(
        "waiter_id", "order_date", "guest_count", "dining_minutes", "final_amount"), names)


def package_sales_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return package_sales_analysis(OrderViews(Tables(spark, root)).completed_lines())


def monthly_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_summary(OrderViews(Tables(spark, root)).completed(
        "order_date", "guest_count", "subtotal_amount", "discount_amount", "final_amount", "commission_amount"))


def channel_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    daily = sales_channel_analysis(OrderViews(Tables(spark, root)).completed(
        "order_date", "order_type", "sales_channel", "guest_count", "subtotal_amount", "final_amount", "commission_amount", where=F.col("order_date").between("2025-11-01", "2025-11-30")))
    return channel_rollup(daily, "2025-11-01", "2025-11-30")


def platform_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    daily = platform_groupbuy_summary(OrderViews(Tables(spark, root)).completed(
        "order_date", "platform_type", "is_group_buy", "final_amount", "commission_rate", "commission_amount", where=F.col("order_date") >= "2025-11-01"))
    return platform_rollup(daily, "2025-11-01")


def monthly_sales_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Materialises the monthly rollup as a table partitioned by month."""
    t = Tables(spark, root)
    rollup = monthly_sales_rollup(t.sales_order, OrderViews(t).lines(), t.dim("store"), t.dim("product"))
    path = new_output_path(spark, "monthly_sales_rollup")
    rollup.write.mode("error").partitionBy("month").parquet(path)
    return spark.read.parquet(path).select("store_name", "product_name", "month",
                                           "total_quantity", "total_revenue")


# --------------------------------------------------------------------------
# reference SQL (DuckDB) used by the tests

CONFORMED_ORDER_CTES = """
latest AS (
    SELECT * FROM sales_order
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
),
items AS (
    SELECT * FROM sales_order_item
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY exported_at) = 1
),
lines AS (
    SELECT i.*, p.product_id, p.product_type, p.selling_price,
           CAST(round(i.quantity * i.unit_price, 2) AS DECIMAL(20,2)) AS line_subtotal,
           CAST(round(round(i.quantity * i.unit_price, 2) * COALESCE(i.discount_rate, 0), 2) AS DECIMAL(20,2))
               AS line_discount,
           CAST(round(i.quantity * i.actual_price, 2) AS DECIMAL(20,2)) AS line_total
    FROM items i JOIN product p ON p.product_code = i.product_code
),
totals AS (
    SELECT order_id, sum(line_subtotal) AS s, sum(line_discount) AS d, sum(line_total) AS f FROM lines GROUP BY 1
),
labelled AS (
    SELECT o.*,
        CASE WHEN trim(order_type_label) = '堂食' THEN 'dine_in' WHEN trim(order_type_label) = '外卖' THEN 'delivery'
             WHEN trim(order_type_label) IN ('外带', '自取') THEN 'takeout' ELSE 'dine_in' END AS order_type,
        CASE WHEN lower(channel_label) LIKE '%美团%' OR lower(channel_label) LIKE '%meituan%' THEN 'meituan'
             WHEN lower(channel_label) LIKE '%抖音%' OR lower(channel_label) LIKE '%douyin%' THEN 'douyin'
             WHEN lower(channel_label) LIKE '%饿了么%' OR lower(channel_label) LIKE '%eleme%' THEN 'eleme'
             ELSE 'store' END AS sales_channel,
        CASE WHEN channel_label LIKE '%美团%' THEN 'meituan' WHEN channel_label LIKE '%抖音%' THEN 'douyin'
             WHEN channel_label LIKE '%饿了么%' THEN 'eleme' WHEN channel_label LIKE '%大众点评%' THEN 'dianping'
             END AS platform_type,
        CASE WHEN payment_label IS NULL THEN NULL
             WHEN lower(payment_label) LIKE '%现金%' OR lower(payment_label) LIKE '%cash%' THEN 'cash'
             WHEN lower(payment_label) LIKE '%微信%' OR lower(payment_label) LIKE '%wechat%' THEN 'wechat'
             WHEN lower(payment_label) LIKE '%支付宝%' OR lower(payment_label) LIKE '%alipay%' THEN 'alipay'
             WHEN lower(payment_label) LIKE '%刷卡%' OR lower(payment_label) LIKE '%card%' THEN 'card'
             WHEN lower(payment_label) LIKE '%会员%' OR lower(payment_label) LIKE '%member%' THEN 'member_balance'
             ELSE 'other' END AS payment_method
    FROM latest o
),
orders AS (
    SELECT l.order_id, l.store_id, CAST(l.order_datetime AS DATE) AS order_date, l.order_datetime,
           l.order_type, l.sales_channel, l.platform_type, l.payment_method,
           lower(trim(l.order_status)) AS order_status, l.guest_count, l.table_number, l.waiter_id,
           l.is_group_buy, l.manual_discount, l.coupon_discount, l.membership_discount, l.rounding_amount,
           CAST(COALESCE(t.s, 0) AS DECIMAL(20,2)) AS subtotal_amount,
           CAST(COALESCE(t.d, 0) AS DECIMAL(20,2)) AS discount_amount,
           CAST(COALESCE(t.f, 0) AS DECIMAL(20,2)) AS final_amount,
           CAST(round(CAST(date_diff('microsecond', l.seat_time, l.leave_time) AS DECIMAL(20,0)) / 60000000, 0)
                AS INTEGER) AS dining_minutes,
           CAST(CASE l.platform_type WHEN 'meituan' THEN 0.08 WHEN 'dianping' THEN 0.08 WHEN 'douyin' THEN 0.06
                WHEN 'eleme' THEN 0.18 END AS DECIMAL(5,4)) AS commission_rate
    FROM labelled l LEFT JOIN totals t ON t.order_id = l.order_id
),
conformed AS (
    SELECT *, CAST(round(final_amount * commission_rate, 2) AS DECIMAL(20,2)) AS commission_amount FROM orders
),
completed AS (
    SELECT c.* FROM conformed c JOIN store s ON s.store_id = c.store_id WHERE c.order_status = 'completed'
)
"""

POS_ORDER_IMPORT_SQL = "WITH " + CONFORMED_ORDER_CTES + """
SELECT order_id, store_id, order_date, order_type, sales_channel, platform_type, payment_method, order_status,
       guest_count, subtotal_amount, discount_amount, final_amount, dining_minutes, commission_rate,
       commission_amount
FROM conformed
"""

STORE_DAILY_OPERATIONS_SQL = "WITH " + CONFORMED_ORDER_CTES + """
SELECT store_id, order_date, count(*) AS order_count, sum(guest_count) AS guest_count,
       count(DISTINCT CASE WHEN order_type = 'dine_in' THEN table_number END) AS table_count,
       round(avg(CASE WHEN order_type = 'dine_in' THEN dining_minutes END), 2) AS avg_dining_minutes,
       round(avg(guest_count), 2) AS avg_guests,
       round(CAST(sum(final_amount) AS DOUBLE) / NULLIF(sum(guest_count), 0), 2) AS per_capita_spending,
       round(CAST(sum(final_amount) AS DOUBLE) / count(final_amount), 2) AS avg_order_value,
       round(CAST(count(*) FILTER (WHERE order_type = 'dine_in') AS DOUBLE)
             / NULLIF(count(DISTINCT CASE WHEN order_type = 'dine_in' THEN table_number END), 0), 2)
           AS table_turnover_rate,
       CAST(sum(subtotal_amount) AS DECIMAL(20,2)) AS presales, CAST(sum(final_amount) AS DECIMAL(20,2)) AS final,
       CAST(sum(discount_amount) AS DECIMAL(20,2)) AS discount,
       round(CAST(sum(discount_amount) AS DOUBLE) / NULLIF(CAST(sum(subtotal_amount) AS DOUBLE), 0) * 100, 2)
           AS discount_rate,
       CAST(sum(manual_discount) AS DECIMAL(20,2)) AS manual, CAST(sum(coupon_discount) AS DECIMAL(20,2)) AS coupon,
       CAST(sum(membership_discount) AS DECIMAL(20,2)) AS membership,
       CAST(sum(rounding_amount) AS DECIMAL(20,2)) AS rounding,
       count(*) FILTER (WHERE order_type = 'dine_in') AS dine_in_orders,
       count(*) FILTER (WHERE order_type = 'takeout') AS takeout_orders,
       count(*) FILTER (WHERE order_type = 'delivery') AS delivery_orders,
       count(*) FILTER (WHERE is_group_buy) AS groupbuy_orders,
       CAST(COALESCE(sum(final_amount) FILTER (WHERE is_group_buy), 0) AS DECIMAL(20,2)) AS groupbuy_revenue,
       CAST(COALESCE(sum(commission_amount), 0) AS DECIMAL(20,2)) AS commission,
       CAST(sum(final_amount) - COALESCE(sum(commission_amount), 0) AS DECIMAL(20,2)) AS net_revenue
FROM completed GROUP BY store_id, order_date
"""

PAYMENT_CHANNEL_ANALYSIS_SQL = "WITH " + CONFORMED_ORDER_CTES + """,
g AS (
    SELECT store_id, order_date, payment_method, count(*) AS order_count,
           CAST(sum(final_amount) AS DECIMAL(20,2)) AS total_amount,
           round(CAST(sum(final_amount) AS DOUBLE) / count(*), 2) AS avg_order_amount
    FROM completed GROUP BY ALL
)
SELECT *, round(CAST(total_amount AS DOUBLE)
                / NULLIF(CAST(sum(total_amount) OVER (PARTITION BY store_id, order_date) AS DOUBLE), 0) * 100, 2)
          AS share_of_day
FROM g
"""

HOURLY_SALES_DISTRIBUTION_SQL = "WITH " + CONFORMED_ORDER_CTES + """
SELECT store_id, order_date, CAST(hour(order_datetime) AS INTEGER) AS hour_of_day, count(*) AS order_count,
       sum(guest_count) AS guest_count, CAST(sum(final_amount) AS DECIMAL(20,2)) AS total_revenue,
       round(CAST(sum(final_amount) AS DOUBLE) / count(*), 2) AS avg_order_amount
FROM completed GROUP BY ALL
"""

MONTHLY_SUMMARY_SQL = "WITH " + CONFORMED_ORDER_CTES + """
SELECT store_id, strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_date) AS operating_days,
       count(*) AS order_count, sum(guest_count) AS guest_count,
       CAST(sum(subtotal_amount) AS DECIMAL(20,2)) AS presales, CAST(sum(final_amount) AS DECIMAL(20,2)) AS final,
       CAST(sum(discount_amount) AS DECIMAL(20,2)) AS discount,
       round(CAST(sum(final_amount) AS DOUBLE) / count(*), 2) AS avg_order_value,
       round(CAST(sum(final_amount) AS DOUBLE) / NULLIF(sum(guest_count), 0), 2) AS per_capita_spending,
       round(CAST(sum(discount_amount) AS DOUBLE) / NULLIF(CAST(sum(subtotal_amount) AS DOUBLE), 0) * 100, 2)
           AS discount_rate,
       CAST(COALESCE(sum(commission_amount), 0) AS DECIMAL(20,2)) AS commission,
       CAST(sum(final_amount) - COALESCE(sum(commission_amount), 0) AS DECIMAL(20,2)) AS net_revenue
FROM completed GROUP BY ALL
"""

WAITER_PERFORMANCE_SQL = "WITH " + CONFORMED_ORDER_CTES + """,
names AS (
    SELECT employee_id, employee_name FROM staff_role
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, role_code) = 1
)
SELECT c.waiter_id, c.store_id, c.order_date, n.employee_name AS waiter_name, count(*) AS order_count,
       sum(c.guest_count) AS guest_count, CAST(sum(c.final_amount) AS DECIMAL(20,2)) AS total_revenue,
       round(CAST(sum(c.final_amount) AS DOUBLE) / count(*), 2) AS avg_order_value,
       round(avg(c.dining_minutes), 2) AS avg_dining_minutes
FROM completed c LEFT JOIN names n ON n.employee_id = c.waiter_id
GROUP BY c.waiter_id, c.store_id, c.order_date, n.employee_name
"""

SALES_CHANNEL_ANALYSIS_SQL = "WITH " + CONFORMED_ORDER_CTES + """,
per AS (
    SELECT store_id, order_date, order_type, sales_channel, count(DISTINCT order_id) AS order_count,
           sum(guest_count) AS guest_count, CAST(sum(subtotal_amount) AS DECIMAL(20,2)) AS presales,
           CAST(sum(final_amount) AS DECIMAL(20,2)) AS final,
           round(CAST(sum(final_amount) AS DOUBLE) / NULLIF(count(final_amount), 0), 2) AS avg_order_value,
           CAST(COALESCE(sum(commission_amount), 0) AS DECIMAL(20,2)) AS commission
    FROM completed GROUP BY ALL
)
SELECT *, CAST(final - commission AS DECIMAL(20,2)) AS net_revenue,
       round(CAST(final AS DOUBLE) / NULLIF(CAST(sum(final) OVER (PARTITION BY store_id, order_date) AS DOUBLE), 0)
             * 100, 2) AS share_of_day
FROM per
"""

PLATFORM_GROUPBUY_SUMMARY_SQL = "WITH " + CONFORMED_ORDER_CTES + """,
per AS (
    SELECT store_id, order_date, platform_type, count(DISTINCT order_id) AS order_count,
           CAST(sum(final_amount) AS DECIMAL(20,2)) AS total_revenue,
           round(CAST(sum(final_amount) AS DOUBLE) / NULLIF(count(final_amount), 0), 2) AS avg_order_amount,
           avg(CAST(commission_rate AS DOUBLE)) AS avg_commission_rate,
           CAST(sum(commission_amount) AS DECIMAL(20,2)) AS commission
    FROM completed WHERE is_group_buy AND platform_type IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(total_revenue - commission AS DECIMAL(20,2)) AS net_revenue,
       round(CAST(commission AS DOUBLE) / NULLIF(CAST(total_revenue AS DOUBLE), 0) * 100, 2) AS commission_percentage
FROM per
"""

CHANNEL_ROLLUP_SQL = "WITH daily AS (" + SALES_CHANNEL_ANALYSIS_SQL + """)
SELECT sales_channel, sum(order_count) AS order_count, sum(guest_count) AS guest_count,
       CAST(sum(final) AS DECIMAL(20,2)) AS final, CAST(sum(commission) AS DECIMAL(20,2)) AS commission,
       CAST(sum(net_revenue) AS DECIMAL(20,2)) AS net_revenue, round(avg(avg_order_value), 2) AS avg_of_daily_order_value
FROM daily WHERE order_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' GROUP BY sales_channel
"""

PLATFORM_ROLLUP_SQL = "WITH daily AS (" + PLATFORM_GROUPBUY_SUMMARY_SQL + """)
SELECT platform_type, sum(order_count) AS order_count, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(commission) AS DECIMAL(20,2)) AS commission, CAST(sum(net_revenue) AS DECIMAL(20,2)) AS net_revenue,
       avg(avg_commission_rate) AS avg_commission_rate
FROM daily WHERE order_date >= DATE '2025-11-01' GROUP BY platform_type
"""

HOURLY_PROFILE_SQL = "WITH hourly AS (" + HOURLY_SALES_DISTRIBUTION_SQL + """)
SELECT hour_of_day, count(*) AS days, sum(order_count) AS order_count, sum(guest_count) AS guest_count,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue,
       round(CAST(sum(order_count) AS DOUBLE) / count(*), 2) AS avg_daily_orders,
       round(CAST(sum(total_revenue) AS DOUBLE) / NULLIF(sum(order_count), 0), 2) AS avg_order_amount
FROM hourly WHERE store_id = 1 AND order_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' GROUP BY hour_of_day
"""

PACKAGE_SALES_ANALYSIS_SQL = "WITH " + CONFORMED_ORDER_CTES + """
SELECT l.product_id, c.store_id, c.order_date, CAST(sum(l.quantity) AS DECIMAL(20,2)) AS total_quantity,
       CAST(sum(l.line_total) AS DECIMAL(20,2)) AS total_revenue,
       round(avg(CAST(l.actual_price AS DOUBLE)), 2) AS avg_selling_price,
       any_value(l.selling_price) AS standard_selling_price,
       CAST(sum(l.line_discount) AS DECIMAL(20,2)) AS total_discount, count(DISTINCT l.order_id) AS order_count
FROM lines l JOIN completed c ON c.order_id = l.order_id
WHERE l.is_package AND l.product_type = 'package'
GROUP BY l.product_id, c.store_id, c.order_date
"""

MONTHLY_SALES_ROLLUP_SQL = "WITH " + CONFORMED_ORDER_CTES + """
SELECT s.store_name, l.master_name AS product_name, CAST(date_trunc('month', o.order_datetime) AS DATE) AS month,
       CAST(sum(l.quantity) AS DECIMAL(20,2)) AS total_quantity, CAST(sum(l.line_total) AS DECIMAL(20,2)) AS total_revenue
FROM (SELECT li.*, p.product_name AS master_name FROM lines li JOIN product p ON p.product_id = li.product_id) l
JOIN latest o ON o.order_id = l.order_id JOIN store s ON s.store_id = o.store_id
GROUP BY ALL
"""


def _with_menu_cost(body: str) -> str:
    """Conformed-order SQL with the menu cost tables (unit cost, current
    recipe) in scope; the menu's recipe-line CTE is renamed so both fit."""
    menu = re.sub(r"\blines\b", "recipe_rows", MENU_COST_CTES)
    return "WITH RECURSIVE " + menu + ", " + CONFORMED_ORDER_CTES + """,
current_recipe AS (
    SELECT product_id, min(recipe_id) AS recipe_id FROM recipe_line
    WHERE is_current AND status = 'approved' GROUP BY product_id
),
enriched AS (
    SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.line_subtotal, l.line_discount, l.line_total,
           r.recipe_id,
           CASE WHEN r.recipe_id IS NOT NULL THEN CAST(round(CAST(l.quantity AS DECIMAL(20,4))
                * CAST(u.unit_cost AS DECIMAL(28,12)), 2) AS DECIMAL(20,2)) END AS theoretical_cost
    FROM lines l LEFT JOIN current_recipe r ON r.product_id = l.product_id
    LEFT JOIN unit_cost u ON u.product_id = l.product_id
)
""" + body


ORDER_ITEM_ENRICH_SQL = _with_menu_cost("""
SELECT *, CASE WHEN line_subtotal > 0 THEN round(CAST(theoretical_cost AS DOUBLE) / CAST(line_subtotal AS DOUBLE) * 100, 2)
               END AS standard_cost_rate,
          CASE WHEN line_total > 0 THEN round(CAST(theoretical_cost AS DOUBLE) / CAST(line_total AS DOUBLE) * 100, 2)
               END AS actual_cost_rate
FROM enriched
""")

PRODUCT_SALES_RANKING_SQL = _with_menu_cost("""
, g AS (
    SELECT e.product_id, c.store_id, c.order_date, CAST(sum(e.quantity) AS DECIMAL(20,2)) AS total_quantity,
           CAST(sum(e.line_subtotal) AS DECIMAL(20,2)) AS presales, CAST(sum(e.line_total) AS DECIMAL(20,2)) AS final,
           CAST(sum(e.line_discount) AS DECIMAL(20,2)) AS discount,
           CAST(sum(e.theoretical_cost) AS DECIMAL(20,2)) AS theoretical_cost, count(DISTINCT e.order_id) AS order_count
    FROM enriched e JOIN completed c ON c.order_id = e.order_id GROUP BY ALL
)
SELECT product_id, store_id, order_date, total_quantity, presales, final, discount, theoretical_cost,
       round(CAST(theoretical_cost AS DOUBLE) / NULLIF(CAST(presales AS DOUBLE), 0) * 100, 2) AS standard_cost_rate,
       round(CAST(theoretical_cost AS DOUBLE) / NULLIF(CAST(final AS DOUBLE), 0) * 100, 2) AS actual_cost_rate,
       CAST(final - theoretical_cost AS DECIMAL(20,2)) AS gross_profit,
       round(CAST(final - theoretical_cost AS DOUBLE) / NULLIF(CAST(final AS DOUBLE), 0) * 100, 2) AS gross_margin_rate,
       order_count
FROM g
""")

TOP_PRODUCTS_SQL = _with_menu_cost("""
, g AS (
    SELECT c.store_id, CAST(date_trunc('month', c.order_date) AS DATE) AS month, e.product_id,
           CAST(sum(e.line_total) AS DECIMAL(20,2)) AS final, sum(e.theoretical_cost) AS cost
    FROM enriched e JOIN completed c ON c.order_id = e.order_id GROUP BY ALL
),
r AS (
    SELECT *, round(CAST(final - cost AS DOUBLE) / NULLIF(CAST(final AS DOUBLE), 0) * 100, 2) AS gross_margin_rate FROM g
)
SELECT store_id, month, CAST(rank AS INTEGER) AS rank, product_id, final, gross_margin_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, month ORDER BY gross_margin_rate DESC NULLS LAST, product_id)
              AS rank FROM r)
WHERE rank <= 20
""")

# What the streaming twin of line costing holds once the stream is read to its end.
STREAM_SALES_COST_SQL = ORDER_ITEM_ENRICH_SQL.replace("SELECT *, CASE WHEN line_subtotal", "SELECT order_item_id, product_id, theoretical_cost, CASE WHEN line_subtotal", 1)
