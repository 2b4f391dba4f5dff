"""Looking back at sales: do till and sheets agree, what did discounts bring,
and how full were the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mensa.functions import rules as R
from mensa.operators.dedup import distinct_by, spread_by
from mensa.plans.finance import DUAL_COST_RATE_DAILY_SQL, dual_cost_rate_daily, sales_rows
from mensa.plans.orders import CONFORMED_ORDER_CTES, known_product_lines, latest_orders
from mensa.plans.recipes import unit_cost_table
from mensa.sources.tables import Tables

SALE_KEYS = ("store_id", "business_date", "product_id")


def sales_reconciliation(lines: DataFrame, orders: DataFrame, sheets: DataFrame) -> DataFrame:
    """Till sales against the daily sheets per store, day and product.

    ``orders`` are the newest versions.  Both sides are stacked and summed
    once, so a key that only one of them has needs no outer join."""
    done = orders.where(R.is_completed(F.col("order_status"))).select("order_id", "store_id", F.to_date("order_datetime").alias("business_date"))
    nothing = F.lit(None).cast("decimal(20,2)")
    pos = lines.join(done, "order_id").select(*SALE_KEYS, F.col("quantity").alias("pos_quantity"), F.col("line_total").alias("pos_amount"),
                                              nothing.alias("sheet_quantity"), nothing.alias("sheet_amount"), F.lit(True).alias("is_pos"))
    sheet = sheets.select("store_id", F.col("sales_date").alias("business_date"), "product_id", nothing.alias("pos_quantity"), nothing.alias("pos_amount"),
                          F.col("sales_quantity").alias("sheet_quantity"), F.col("product_revenue").alias("sheet_amount"), F.lit(False).alias("is_pos"))
    measures = ("pos_quantity", "sheet_quantity", "pos_amount", "sheet_amount")
    sums = pos.unionByName(sheet).groupBy(*SALE_KEYS).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("decimal(20,2)").alias(m) for m in measures], F.max("is_pos").alias("in_pos"), F.min("is_pos").alias("only_pos"))
    equal = (F.col("pos_quantity") == F.col("sheet_quantity")) & (F.col("pos_amount") == F.col("sheet_amount"))
    status = F.when(F.col("only_pos"), "pos_only").when(~F.col("in_pos"), "sheet_only").when(equal, "match").otherwise("difference")
    return sums.select(*SALE_KEYS, *measures, (F.col("pos_amount") - F.col("sheet_amount")).cast("decimal(20,2)").alias("amount_difference"), status.alias("status"))


def dated_sheet_rows(sales_detail: DataFrame) -> DataFrame:
    """Rows of the daily sheets that have a date and were not refunded, without repeats."""
    rows = sales_detail.where("sales_date is not null and is_refunded = false").select(
        "sales_detail_id", "store_code", "product_code", "sales_date", "sales_quantity", "product_revenue")
    return distinct_by(spread_by(rows, "sales_detail_id", sales_detail.count()), "sales_detail_id")


def sales_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sheets = dated_sheet_rows(t.sales_detail).join(t.dim("store", t.store.select("store_code", "store_id")), "store_code").join(
        t.dim("product", t.product.select("product_code", "product_id")), "product_code")
    orders = latest_orders(t.sales_order, ("order_id", "exported_at", "store_id", "order_datetime", "order_status"))
    lines = known_product_lines(t.sales_order_item, t.dim("product"), wanted=("order_id", "product_id", "quantity", "line_total"))
    return sales_reconciliation(lines, orders, sheets)


def discount_episodes(daily: DataFrame, days_before: int = 28) -> DataFrame:
    """Runs of discounted days of a product in a store, against its undiscounted days before.

    A day's number less its rank among the discounted days is the same all
    through a run of consecutive days.  A window holds one row per day of a store and product."""
    pair = ["store_id", "product_id"]
    number = F.unix_date("sales_date")
    rows = daily.select(*pair, "sales_date", number.alias("day"), F.coalesce(R.dbl(F.col("total_quantity")), F.lit(0.0)).alias("quantity"),
                        F.coalesce(F.col("total_discount") > 0, F.lit(False)).alias("discounted"), "total_theoretical_cost", "total_revenue", "total_presales")
    past = Window.partitionBy(*pair).orderBy("day").rangeBetween(-days_before, -1)
    rows = rows.withColumn("base", F.avg(F.when(~F.col("discounted"), F.col("quantity"))).over(past)).where("discounted")
    run = F.col("day") - F.row_number().over(Window.partitionBy(*pair).orderBy("day"))
    found = rows.withColumn("run", run).groupBy(*pair, "run").agg(
        F.min("sales_date").alias("start_date"), F.max("sales_date").alias("end_date"), F.count("*").alias("days"),
        F.avg("quantity").alias("daily_quantity"), F.min_by("base", "day").alias("base_quantity"),
        *[R.dbl(F.sum(c)).alias(c) for c in ("total_theoretical_cost", "total_revenue", "total_presales")])
    base, cost = F.col("base_quantity"), F.col("total_theoretical_cost")
    part = lambda whole: cost / F.when(F.col(whole) != 0, F.col(whole))
    return found.select(*pair, "start_date", "end_date", "days", "daily_quantity", "base_quantity",
                        ((F.col("daily_quantity") - base) / F.when(base != 0, base) * 100).alias("uplift_rate"),
                        ((part("total_revenue") - part("total_presales")) * 100).alias("margin_erosion_rate"))


def discount_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return discount_episodes(dual_cost_rate_daily(sales_rows(t.sales_detail, t.dim("store"), t.dim("product"), unit_cost_table(t))))


def table_occupancy(orders: DataFrame) -> DataFrame:
    """Most parties seated at once per store and day, and the first moment of it.

    ``orders`` are the newest versions.  A party counts on every day it is there,
    but days on which nobody sits down are left out.  Comings and goings of a
    moment are summed first, so a window holds at most one row per moment of a day."""
    parties = orders.where(R.is_completed(F.col("order_status")) & (R.order_type(F.col("order_type_label")) == "dine_in") & (F.col("seat_time") < F.col("leave_time")))
    last_day = F.to_date(F.col("leave_time") - F.expr("interval 1 microsecond"))
    there = parties.select("store_id", "seat_time", "leave_time", F.explode(F.sequence(F.to_date("seat_time"), last_day)).alias("business_date"))
    midnight = F.col("business_date").cast("timestamp_ntz")
    sits_down = (F.col("seat_time") >= midnight).cast("int")
    change = lambda at, parties, seated: F.struct(at.alias("at"), F.lit(parties).alias("parties"), seated.alias("seated"))
    changes = F.array(change(F.greatest(F.col("seat_time"), midnight), 1, sits_down), change(F.col("leave_time"), -1, F.lit(0)))
    moments = there.select("store_id", "business_date", F.explode(changes).alias("c")).where(F.to_date("c.at") == F.col("business_date"))
    moments = moments.groupBy("store_id", "business_date", "c.at").agg(F.sum("c.parties").alias("parties"), F.sum("c.seated").alias("seated"))
    now = F.sum("parties").over(Window.partitionBy("store_id", "business_date").orderBy("at")).alias("now")
    return moments.select("store_id", "business_date", "at", "seated", now).groupBy("store_id", "business_date").agg(
        F.max("now").cast("bigint").alias("peak_parties"), F.min_by("at", F.struct(-F.col("now"), F.col("at"))).alias("peak_at"),
        F.sum("seated").alias("seated")).where("seated > 0").drop("seated")


def table_occupancy_job(spark: SparkSession, root: str) -> DataFrame:
    columns = ("order_id", "exported_at", "store_id", "order_status", "order_type_label", "seat_time", "leave_time")
    return table_occupancy(latest_orders(Tables(spark, root).sales_order, columns))


# --------------------------------------------------------------------------
# reference SQL (DuckDB)

SALES_RECONCILIATION_SQL = "WITH " + CONFORMED_ORDER_CTES + """,
pos AS (
    SELECT o.store_id, o.order_date AS business_date, l.product_id, sum(l.quantity) AS q, sum(l.line_total) AS a
    FROM lines l JOIN conformed o ON o.order_id = l.order_id WHERE o.order_status = 'completed' GROUP BY ALL
),
sheet AS (
    SELECT s.store_id, d.sales_date AS business_date, p.product_id, sum(d.sales_quantity) AS q, sum(d.product_revenue) AS a
    FROM (SELECT DISTINCT * FROM sales_detail WHERE sales_date IS NOT NULL AND is_refunded = false) d
    JOIN store s ON s.store_code = d.store_code JOIN product p ON p.product_code = d.product_code GROUP BY ALL
)
SELECT store_id, business_date, product_id, CAST(coalesce(pos.q, 0) AS DECIMAL(20,2)) AS pos_quantity, CAST(coalesce(sheet.q, 0) AS DECIMAL(20,2)) AS sheet_quantity,
       CAST(coalesce(pos.a, 0) AS DECIMAL(20,2)) AS pos_amount, CAST(coalesce(sheet.a, 0) AS DECIMAL(20,2)) AS sheet_amount,
       CAST(coalesce(pos.a, 0) - coalesce(sheet.a, 0) AS DECIMAL(20,2)) AS amount_difference,
       CASE WHEN sheet.store_id IS NULL THEN 'pos_only' WHEN pos.store_id IS NULL THEN 'sheet_only'
            WHEN coalesce(pos.q, 0) = coalesce(sheet.q, 0) AND coalesce(pos.a, 0) = coalesce(sheet.a, 0) THEN 'match' ELSE 'difference' END AS status
FROM pos FULL JOIN sheet USING (store_id, business_date, product_id)
"""

# A discounted day starts an episode when the day before isn't one.
DISCOUNT_EPISODES_SQL = "WITH daily AS (" + DUAL_COST_RATE_DAILY_SQL + """),
marked AS (SELECT *, coalesce(total_quantity, 0)::DOUBLE AS q, coalesce(total_discount > 0, false) AS discounted FROM daily),
runs AS (
    SELECT *, sum(CASE WHEN earlier = sales_date - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY store_id, product_id ORDER BY sales_date) AS run
    FROM (SELECT *, lag(sales_date) OVER (PARTITION BY store_id, product_id ORDER BY sales_date) AS earlier FROM marked WHERE discounted)
),
episodes AS (
    SELECT store_id, product_id, min(sales_date) AS start_date, max(sales_date) AS end_date, count(*) AS days, sum(q) / count(*) AS daily_quantity,
           sum(total_theoretical_cost)::DOUBLE AS k, sum(total_revenue)::DOUBLE AS r, sum(total_presales)::DOUBLE AS p
    FROM runs GROUP BY store_id, product_id, run
),
based AS (
    SELECT *, (SELECT avg(m.q) FROM marked m WHERE m.store_id = e.store_id AND m.product_id = e.product_id AND NOT m.discounted
                 AND m.sales_date BETWEEN e.start_date - 28 AND e.start_date - 1) AS base_quantity FROM episodes e
)
SELECT store_id, product_id, start_date, end_date, days, daily_quantity, base_quantity, (daily_quantity - base_quantity) / nullif(base_quantity, 0) * 100 AS uplift_rate,
       (k / nullif(r, 0) - k / nullif(p, 0)) * 100 AS margin_erosion_rate
FROM based
"""

# Parties counted anew at every moment at which one of them sits down, and at midnight.
TABLE_OCCUPANCY_SQL = "WITH " + CONFORMED_ORDER_CTES + """,
parties AS (
    SELECT l.store_id, l.seat_time, l.leave_time FROM latest l JOIN conformed c ON c.order_id = l.order_id
    WHERE c.order_status = 'completed' AND c.order_type = 'dine_in' AND l.seat_time < l.leave_time
),
days AS (SELECT DISTINCT store_id, CAST(seat_time AS DATE) AS business_date FROM parties),
moments AS (SELECT DISTINCT store_id, CAST(seat_time AS DATE) AS business_date, seat_time AS moment FROM parties
            UNION SELECT store_id, business_date, CAST(business_date AS TIMESTAMP) FROM days),
counted AS (
    SELECT m.*, count(*) AS parties FROM moments m JOIN parties p ON p.store_id = m.store_id AND p.seat_time <= m.moment AND p.leave_time > m.moment GROUP BY ALL
)
SELECT store_id, business_date, max(parties) AS peak_parties, first(moment ORDER BY parties DESC, moment) AS peak_at FROM counted GROUP BY ALL
"""
