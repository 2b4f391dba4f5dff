"""Dual cost-rate finance over the daily sales sheets.

Two cost rates are tracked side by side: cost over pre-discount sales
(standard rate) and cost over post-discount revenue (actual rate); their gap
is the margin eroded by discounting.  Sales rows are costed by joining the
broadcast unit cost table (one row per product) instead of exploding recipes
per sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mensa.functions import rules as R
from mensa.operators.dedup import distinct_by
from mensa.plans.recipes import bom_table, menu_table_rows, unit_cost_table
from mensa.session import new_output_path
from mensa.sources.tables import Tables, bounded_broadcast


def sales_rows(sales_detail: DataFrame, store: DataFrame, product: DataFrame,
               unit_cost: DataFrame) -> DataFrame:
    """Distinct sales rows of known stores and products, dated and not
    refunded, each with cost = round(quantity x unit cost, 2).

    Filters and the broadcast dimension joins run before the de-duplication
    shuffle, so only rows that survive them are shuffled.
    """
    needed = ("sales_detail_id", "store_code", "product_code", "sales_date", "sales_quantity", "presales_amount",
              "product_discount", "product_revenue", "is_refunded")
    sheets = distinct_by(sales_detail.select(*needed)
                         .where(F.col("sales_date").isNotNull() & (F.col("is_refunded") == F.lit(False))),
                         "sales_detail_id")
    rows = (sheets.join(store.select("store_code", "store_id", F.col("brand_id").alias("store_brand_id")),
                        "store_code")
            .join(product.select("product_code", "product_id", "product_name"), "product_code")
            .join(unit_cost.select("product_id", "unit_cost"), "product_id", "left"))
    cost = R.line_cost(F.col("sales_quantity"), F.coalesce(F.col("unit_cost"), F.lit(0.0)))
    return rows.withColumn("cost", cost.cast("decimal(12,2)"))


def dual_rates(p: Column, r: Column, k: Column) -> dict[str, Column]:
    """Rates from presales P, revenue R and cost K, each rounded once to 2."""
    std_margin = R.pct(p - k, p, None)
    act_margin = R.pct(r - k, r, None)
    return {
        "standard_cost_rate": R.pct(k, p),
        "actual_cost_rate": R.pct(k, r),
        "cost_rate_variance": F.round(R.pct(k, r, None) - R.pct(k, p, None), 2),
        "standard_gross_margin_rate": F.round(std_margin, 2),
        "actual_gross_margin_rate": F.round(act_margin, 2),
        "margin_erosion_rate": F.round(std_margin - act_margin, 2),
    }


def _sums(*extra: Column) -> list[Column]:
    return [
        F.sum("sales_quantity").cast("decimal(20,2)").alias("total_quantity"),
        F.sum("presales_amount").cast("decimal(20,2)").alias("total_presales"),
        F.sum("product_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("cost").cast("decimal(20,2)").alias("_cost"),
        *extra,
    ]


def dual_cost_rate_daily(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("store_id", "sales_date", "product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        *_sums(F.sum("product_discount").cast("decimal(20,2)").alias("total_discount")))
    p, r, k = F.col("total_presales"), F.col("total_revenue"), F.col("_cost")
    rates = dual_rates(p, r, k)
    return agg.select(
        "store_id", "sales_date", "product_id", "transaction_count", "total_quantity",
        "total_presales", "total_revenue", "total_discount",
        F.col("_cost").alias("total_theoretical_cost"),
        R.pct(F.col("total_discount"), p).alias("actual_discount_rate"),
        *[rates[c].alias(c) for c in ("standard_cost_rate", "actual_cost_rate", "cost_rate_variance",
                                      "standard_gross_margin_rate", "actual_gross_margin_rate",
                                      "margin_erosion_rate")])


def cross_store_comparison(daily: DataFrame, product: DataFrame, store_a: int = 1, store_b: int = 2) -> DataFrame:
    """Highest daily actual cost rate of two stores per month and product name."""
    rows = daily.join(product.select("product_id", "product_name"), "product_id").select(
        F.date_format("sales_date", "yyyy-MM").alias("year_month"), "product_name", "store_id",
        "actual_cost_rate")
    agg = rows.groupBy("year_month", "product_name").agg(
        F.max(F.when(F.col("store_id") == store_a, F.col("actual_cost_rate"))).alias("store1_cost_rate"),
        F.max(F.when(F.col("store_id") == store_b, F.col("actual_cost_rate"))).alias("store2_cost_rate"))
    return agg.withColumn("rate_difference", F.abs(F.col("store1_cost_rate") - F.col("store2_cost_rate")))


def _term(num: Column, den: Column, *inputs: Column) -> Column:
    """num / den x 100; 0 when the denominator is not > 0; null on null input."""
    any_null = F.lit(False)
    for c in (num, den, *inputs):
        any_null = any_null | c.isNull()
    return (F.when(any_null, F.lit(None).cast("double"))
            .when(den > 0, R.dbl(num) / R.dbl(den) * 100.0)
            .otherwise(F.lit(0.0)))


def row_cost_rates(rows: DataFrame) -> DataFrame:
    p, r, k = F.col("presales_amount"), F.col("product_revenue"), F.col("cost")
    d = F.col("product_discount")
    out = rows.select(
        "sales_detail_id",
        _term(d, p).alias("discount_rate"),
        _term(k, p).alias("standard_cost_rate"),
        _term(k, r).alias("actual_cost_rate"),
        _term(p - k, p).alias("standard_gross_margin"),
        _term(r - k, r).alias("actual_gross_margin"))
    variance = F.col("actual_cost_rate") - F.col("standard_cost_rate")
    impact = (F.when(variance.isNull() | F.col("discount_rate").isNull(), F.lit(None).cast("double"))
              .when(F.col("discount_rate") > 0, variance / F.col("discount_rate"))
              .otherwise(F.lit(0.0)))
    return out.select(
        "sales_detail_id", "discount_rate", "standard_cost_rate", "actual_cost_rate",
        variance.alias("cost_rate_variance"), impact.alias("discount_impact"),
        "standard_gross_margin", "actual_gross_margin",
        (F.col("standard_gross_margin") - F.col("actual_gross_margin")).alias("margin_erosion"))


def monthly_dual_cost_report(rows: DataFrame, store_id: int, month: str) -> DataFrame:
    """One store-month product list with rates and a warning label, worst
    margin erosion first."""
    start = F.lit(month + "-01").cast("date")
    picked = rows.where((F.col("store_id") == store_id)
                        & (F.col("sales_date") >= start) & (F.col("sales_date") < F.add_months(start, 1)))
    agg = picked.groupBy("product_id", "product_name").agg(*_sums())
    rates = dual_rates(F.col("total_presales"), F.col("total_revenue"), F.col("_cost"))
    out = agg.select("product_id", "product_name", "total_quantity", "total_presales", "total_revenue",
                     *[rates[c].alias(c) for c in ("standard_cost_rate", "actual_cost_rate",
                                                   "standard_gross_margin_rate",
                                                   "actual_gross_margin_rate", "margin_erosion_rate")])
    warning = (F.when(F.col("margin_erosion_rate") > 15, "over_promoted")
               .when(F.col("actual_gross_margin_rate") < 40, "low_margin").otherwise("normal"))
    return out.withColumn("warning", warning).orderBy(F.col("margin_erosion_rate").desc_nulls_last(),
                                                      "product_id")


def monthly_rates(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("store_id", "store_brand_id", F.trunc("sales_date", "month").alias("month"),
                       "product_id").agg(*_sums())
    rates = dual_rates(F.col("total_presales"), F.col("total_revenue"), F.col("_cost"))
    return agg.select("*", *[v.alias(c) for c, v in rates.items()])


def cross_brand_comparison(rows: DataFrame, start_month: str, end_month: str) -> DataFrame:
    start = F.lit(start_month + "-01").cast("date")
    end = F.add_months(F.lit(end_month + "-01").cast("date"), 1)
    picked = rows.where((F.col("sales_date") >= start) & (F.col("sales_date") < end)
                        & F.col("store_brand_id").isNotNull())
    monthly = monthly_rates(picked)
    return monthly.groupBy(F.col("store_brand_id").alias("brand_id"), "product_id").agg(
        F.avg("standard_cost_rate").alias("avg_standard_cost_rate"),
        F.avg("actual_cost_rate").alias("avg_actual_cost_rate"),
        F.avg("actual_gross_margin_rate").alias("avg_actual_gross_margin_rate"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"))


def sales_summary_rollup(rows: DataFrame) -> DataFrame:
    """Day, week (Monday) and month periods, per store and all stores (null
    store), per product, with the revenue growth on the preceding period.

    Sales are first summed per day, store and product, and from there per day
    and product for all stores.  Those sums are shuffled by store and product
    once, and only then count once each as a day, a week and a month.  A store
    and product (or a product of all stores) has one row per day there, so it is
    bounded by the length of the history, not by the sales volume.
    """
    amounts = ("sales_quantity", "presales_amount", "product_revenue", "cost")
    sums = [F.sum(c).alias(c) for c in amounts]
    daily = rows.groupBy("sales_date", "store_id", "product_id").agg(*sums)
    all_stores = daily.groupBy("sales_date", "product_id").agg(*sums).withColumn("store_id", F.lit(None).cast("bigint"))
    day = F.col("sales_date")
    starts = (("day", day), ("week", F.to_date(F.date_trunc("week", day))), ("month", F.trunc(day, "month")))
    days = daily.unionByName(all_stores).repartition("store_id", "product_id").select(
        "store_id", "product_id", *amounts,
        F.inline(F.array(*[F.struct(F.lit(kind).alias("period_type"), start.alias("period_start")) for kind, start in starts])))
    # One sort serves both windows: the sums of a period, of which its first
    # row is kept, and the period before.  Grouping would hold every period of
    # a task in memory, twice, before that sort.
    series = ("period_type", "store_id", "product_id")
    period = Window.partitionBy(*series, "period_start").orderBy("period_start")
    whole = period.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    names = ("quantity", "presales", "revenue", "cost")
    cube = days.select(*series, "period_start", F.row_number().over(period).alias("_row"),
                       *[F.sum(c).over(whole).cast("decimal(20,2)").alias(name) for c, name in zip(amounts, names)]).where("_row = 1")
    prev_start = (F.when(F.col("period_type") == "day", F.date_sub("period_start", 1))
                  .when(F.col("period_type") == "week", F.date_sub("period_start", 7))
                  .otherwise(F.add_months("period_start", -1)))
    # The row before in (type, store, product) order is the preceding
    # period exactly when its start is the expected one; a gap gives null.
    w = Window.partitionBy(*series).orderBy("period_start")
    prev_revenue = F.when(F.lag("period_start").over(w) == prev_start, F.lag("revenue").over(w))
    return cube.select(
        "period_type", "period_start", "store_id", "product_id",
        "quantity", "presales", "revenue", "cost",
        R.pct(F.col("cost"), F.col("revenue")).alias("actual_cost_rate"),
        R.pct(F.col("revenue") - prev_revenue, prev_revenue).alias("revenue_growth_rate"))


def ingredient_cost_summary(rows: DataFrame, bom: DataFrame, bom_rows: int | None = None) -> DataFrame:
    """Theoretical raw-material usage and cost implied by sales.

    Sales are first summed per (month, store, product); only that small
    table meets the per-product requirement table, so the fan-out to
    ingredients happens after the heavy aggregation.  Usage is linear in the
    sold quantity, so this equals costing every sales row separately.  The
    requirement table has at most ``bom_rows`` rows (the exploded menu); it
    is broadcast when that bound passes the size check, and otherwise left to
    the adaptive planner, which broadcasts on measured sizes only.
    """
    per_root = bom.groupBy(F.col("root_product_id").alias("product_id"), "ingredient_id").agg(
        F.sum("total_quantity").alias("unit_quantity"), F.sum("total_cost").alias("unit_cost"))
    if bom_rows is not None:
        per_root = bounded_broadcast(per_root, bom_rows)
    sold = rows.groupBy(F.trunc("sales_date", "month").alias("month"), "store_id", "product_id").agg(
        F.sum(R.dbl(F.col("sales_quantity"))).alias("qty"), F.count(F.lit(1)).alias("n"))
    joined = sold.join(per_root, "product_id")
    agg = joined.groupBy("month", "store_id", "ingredient_id").agg(
        F.sum(F.col("qty") * F.col("unit_quantity")).alias("usage_quantity"),
        F.sum(F.col("qty") * F.col("unit_cost")).alias("usage_cost"),
        F.sum("n").cast("bigint").alias("use_count"))
    return agg.select("month", "store_id", "ingredient_id", "usage_quantity", "usage_cost",
                      R.ratio(F.col("usage_cost"), F.col("usage_quantity"), None).alias("avg_unit_cost"),
                      "use_count")


def actual_consumption(ledger: DataFrame) -> DataFrame:
    used = ledger.where(F.col("transaction_type").isin("consume", "waste"))
    moves = distinct_by(used.select("transaction_id", "transaction_time", "warehouse_id", "product_id", "quantity"), "transaction_id")
    return moves.groupBy(F.trunc(F.to_date("transaction_time"), "month").alias("month"),
                         F.col("warehouse_id").alias("store_id"),
                         F.col("product_id").alias("ingredient_id")).agg(
        (-F.sum("quantity")).cast("double").alias("actual_quantity"))


def cost_variance_analysis(usage: DataFrame, ledger: DataFrame, product: DataFrame) -> DataFrame:
    keys = ["month", "store_id", "ingredient_id"]
    theo = usage.select(*keys, F.col("usage_quantity").alias("theoretical_quantity"))
    both = theo.join(actual_consumption(ledger), keys, "full_outer").select(
        *keys, F.coalesce("theoretical_quantity", F.lit(0.0)).alias("theoretical_quantity"),
        F.coalesce("actual_quantity", F.lit(0.0)).alias("actual_quantity"))
    cost = product.select(F.col("product_id").alias("ingredient_id"), "current_cost")
    variance = F.col("actual_quantity") - F.col("theoretical_quantity")
    out = both.join(cost, "ingredient_id", "left").withColumn("variance_quantity", variance)
    return out.select(
        *keys, "theoretical_quantity", "actual_quantity", "variance_quantity",
        R.pct(F.col("variance_quantity"), F.col("theoretical_quantity")).alias("variance_rate"),
        (F.col("variance_quantity") * R.dbl(F.col("current_cost"))).alias("variance_cost"),
        F.when(F.col("variance_quantity") > 0, "unfavourable")
        .when(F.col("variance_quantity") < 0, "favourable").otherwise("neutral").alias("status"))


def profit_report(rows: DataFrame, period_costs: DataFrame | None = None) -> DataFrame:
    """Monthly profit per store and per brand (store null) and for the chain
    (both null): revenue, discount, cost, gross profit, operating expenses
    (labour, rent, utilities from ``period_costs``), net profit and margins.
    Where no expense is known, neither is the net profit."""
    monthly = rows.groupBy(F.trunc("sales_date", "month").alias("month"),
                           F.col("store_brand_id").alias("brand_id"), "store_id").agg(
        F.sum("presales_amount").alias("presales"), F.sum("product_discount").alias("discount"),
        F.sum("product_revenue").alias("revenue"), F.sum("cost").alias("cost"))
    if period_costs is not None:
        monthly = monthly.join(period_costs, ["month", "store_id"], "left")
    else:
        monthly = monthly.withColumns({c: F.lit(None).cast("decimal(20,2)")
                                       for c in ("labour_cost", "rent_cost", "utility_cost")})
    money = ("presales", "discount", "revenue", "cost", "labour_cost", "rent_cost", "utility_cost")
    rolled = monthly.rollup("month", "brand_id", "store_id").agg(
        *[F.sum(c).cast("decimal(20,2)").alias(c) for c in money],
        F.grouping_id().alias("_level"))
    rolled = rolled.where(F.col("month").isNotNull() & (F.col("_level") != 6))
    gross = (F.col("revenue") - F.col("cost")).cast("decimal(20,2)")
    known = F.coalesce("labour_cost", "rent_cost", "utility_cost").isNotNull()
    expenses = F.when(known, F.coalesce("labour_cost", F.lit(0)) + F.coalesce("rent_cost", F.lit(0))
                      + F.coalesce("utility_cost", F.lit(0)))
    net = (gross - expenses).cast("decimal(20,2)")
    return rolled.select(
        "month", "brand_id", "store_id",
        F.when(F.col("_level") == 0, "store").when(F.col("_level") == 1, "brand").otherwise("chain")
        .alias("report_level"),
        F.col("presales").alias("gross_sales"), "discount", F.col("revenue").alias("net_revenue"),
        "cost", gross.alias("gross_profit"), "labour_cost", "rent_cost", "utility_cost",
        net.alias("net_profit"),
        R.pct(gross, F.col("revenue")).alias("gross_margin_rate"),
        R.pct(net, F.col("revenue")).alias("net_margin_rate"),
        R.pct(F.col("cost"), F.col("revenue")).alias("actual_cost_rate"))


# Discount-depth bands used as the promotion type of a sales row.
def promotion_type(discount_rate: Column) -> Column:
    return (F.when(discount_rate.isNull(), "unknown")
            .when(discount_rate <= 0, "no_discount")
            .when(discount_rate < 10, "light")
            .when(discount_rate < 20, "moderate")
            .when(discount_rate < 30, "deep")
            .otherwise("clearance"))


def promotion_effect(rows: DataFrame) -> DataFrame:
    """Sales grouped by promotion type (the row's discount depth) with the
    margin erosion of each type and its gap to undiscounted sales."""
    typed = rows.withColumn("promotion_type",
                            promotion_type(R.pct(F.col("product_discount"), F.col("presales_amount"), None)))
    agg = typed.groupBy("promotion_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum("sales_quantity").cast("decimal(20,2)").alias("total_quantity"),
        F.sum("presales_amount").cast("decimal(20,2)").alias("total_presales"),
        F.sum("product_discount").cast("decimal(20,2)").alias("total_discount"),
        F.sum("product_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("cost").cast("decimal(20,2)").alias("total_cost"))
    rates = dual_rates(F.col("total_presales"), F.col("total_revenue"), F.col("total_cost"))
    out = agg.select("*", R.pct(F.col("total_discount"), F.col("total_presales")).alias("discount_rate"),
                     *[rates[c].alias(c) for c in ("standard_gross_margin_rate", "actual_gross_margin_rate",
                                                   "margin_erosion_rate")])
    # The aggregate holds one row per promotion type (six at most), so one
    # window over all of it is bounded whatever the data volume.
    base = F.max(F.when(F.col("promotion_type") == "no_discount", F.col("actual_gross_margin_rate"))).over(
        Window.partitionBy())
    return out.withColumn("margin_gap_vs_no_discount", F.round(F.col("actual_gross_margin_rate") - base, 2))


# --------------------------------------------------------------------------
# jobs over a data folder


def _rows(t: Tables) -> DataFrame:
    return sales_rows(t.sales_detail, t.dim("store"), t.dim("product"), unit_cost_table(t))


def dual_cost_rate_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return dual_cost_rate_daily(_rows(Tables(spark, root)))


def cross_store_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cross_store_comparison(dual_cost_rate_daily(_rows(t)), t.dim("product"))


def row_cost_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return row_cost_rates(_rows(Tables(spark, root)))


def monthly_dual_cost_report_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_dual_cost_report(_rows(Tables(spark, root)), 1, "2025-09")


def cross_brand_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return cross_brand_comparison(_rows(Tables(spark, root)), "2025-09", "2025-10")


def sales_summary_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the summary table and returns it."""
    path = new_output_path(spark, "sales_summary")
    sales_summary_rollup(_rows(Tables(spark, root))).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def _usage(t: Tables) -> DataFrame:
    bom = bom_table(t)
    return ingredient_cost_summary(_rows(t), bom, menu_table_rows(t, "explode_bom", bom))


def ingredient_cost_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return _usage(Tables(spark, root))


def cost_variance_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    usage = _usage(t)
    return cost_variance_analysis(usage, t.inventory_transaction, t.dim("product"))


def profit_report_job(spark: SparkSession, root: str) -> DataFrame:
    return profit_report(_rows(Tables(spark, root)))


def promotion_effect_job(spark: SparkSession, root: str) -> DataFrame:
    return promotion_effect(_rows(Tables(spark, root)))


# --------------------------------------------------------------------------
# reference SQL (DuckDB) used by the tests


def _sales_sql(body: str) -> str:
    from mensa.plans.recipes import MENU_COST_CTES
    return "WITH RECURSIVE " + MENU_COST_CTES + """,
sales AS (
    SELECT d.* EXCLUDE (product_name), s.store_id, s.brand_id AS store_brand_id, p.product_id, p.product_name,
           CAST(round(d.sales_quantity * CAST(COALESCE(u.unit_cost, 0) AS DECIMAL(28,12)), 2) AS DECIMAL(12,2))
               AS cost
    FROM (SELECT * FROM sales_detail
          QUALIFY row_number() OVER (PARTITION BY sales_detail_id ORDER BY loaded_at) = 1) d
    JOIN store s ON s.store_code = d.store_code
    JOIN product p ON p.product_code = d.product_code
    LEFT JOIN unit_cost u ON u.product_id = p.product_id
    WHERE d.sales_date IS NOT NULL AND d.is_refunded = false
)
""" + body


_RATES = """
    round(K / NULLIF(P, 0) * 100, 2) AS standard_cost_rate,
    round(K / NULLIF(R, 0) * 100, 2) AS actual_cost_rate,
    round((K / NULLIF(R, 0) - K / NULLIF(P, 0)) * 100, 2) AS cost_rate_variance,
    round((P - K) / NULLIF(P, 0) * 100, 2) AS standard_gross_margin_rate,
    round((R - K) / NULLIF(R, 0) * 100, 2) AS actual_gross_margin_rate,
    round((P - K) / NULLIF(P, 0) * 100 - (R - K) / NULLIF(R, 0) * 100, 2) AS margin_erosion_rate
"""

DUAL_COST_RATE_DAILY_SQL = _sales_sql(""",
g AS (
    SELECT store_id, sales_date, product_id, count(*) AS transaction_count,
           CAST(sum(sales_quantity) AS DECIMAL(20,2)) AS total_quantity,
           CAST(sum(presales_amount) AS DECIMAL(20,2)) AS total_presales,
           CAST(sum(product_revenue) AS DECIMAL(20,2)) AS total_revenue,
           CAST(sum(product_discount) AS DECIMAL(20,2)) AS total_discount,
           CAST(sum(cost) AS DECIMAL(20,2)) AS total_theoretical_cost,
           CAST(sum(presales_amount) AS DOUBLE) AS P, CAST(sum(product_revenue) AS DOUBLE) AS R,
           CAST(sum(cost) AS DOUBLE) AS K, CAST(sum(product_discount) AS DOUBLE) AS D
    FROM sales GROUP BY ALL
)
SELECT store_id, sales_date, product_id, transaction_count, total_quantity, total_presales, total_revenue,
       total_discount, total_theoretical_cost, round(D / NULLIF(P, 0) * 100, 2) AS actual_discount_rate,
""" + _RATES + " FROM g")

ROW_COST_RATES_SQL = _sales_sql(""",
r AS (
    SELECT sales_detail_id, CAST(presales_amount AS DOUBLE) AS p, CAST(product_revenue AS DOUBLE) AS r,
           CAST(cost AS DOUBLE) AS k, CAST(product_discount AS DOUBLE) AS d FROM sales
),
t AS (
    SELECT sales_detail_id,
           CASE WHEN d IS NULL OR p IS NULL THEN NULL WHEN p > 0 THEN d / p * 100 ELSE 0 END AS discount_rate,
           CASE WHEN k IS NULL OR p IS NULL THEN NULL WHEN p > 0 THEN k / p * 100 ELSE 0 END AS standard_cost_rate,
           CASE WHEN k IS NULL OR r IS NULL THEN NULL WHEN r > 0 THEN k / r * 100 ELSE 0 END AS actual_cost_rate,
           CASE WHEN k IS NULL OR p IS NULL THEN NULL WHEN p > 0 THEN (p - k) / p * 100 ELSE 0 END
               AS standard_gross_margin,
           CASE WHEN k IS NULL OR r IS NULL THEN NULL WHEN r > 0 THEN (r - k) / r * 100 ELSE 0 END
               AS actual_gross_margin
    FROM r
)
SELECT sales_detail_id, discount_rate, standard_cost_rate, actual_cost_rate,
       actual_cost_rate - standard_cost_rate AS cost_rate_variance,
       CASE WHEN discount_rate IS NULL OR actual_cost_rate - standard_cost_rate IS NULL THEN NULL
            WHEN discount_rate > 0 THEN (actual_cost_rate - standard_cost_rate) / discount_rate ELSE 0 END
           AS discount_impact,
       standard_gross_margin, actual_gross_margin, standard_gross_margin - actual_gross_margin AS margin_erosion
FROM t
""")

MONTHLY_DUAL_COST_REPORT_SQL = _sales_sql(""",
g AS (
    SELECT product_id, product_name, CAST(sum(sales_quantity) AS DECIMAL(20,2)) AS total_quantity,
           CAST(sum(presales_amount) AS DECIMAL(20,2)) AS total_presales,
           CAST(sum(product_revenue) AS DECIMAL(20,2)) AS total_revenue,
           CAST(sum(presales_amount) AS DOUBLE) AS P, CAST(sum(product_revenue) AS DOUBLE) AS R,
           CAST(sum(cost) AS DOUBLE) AS K
    FROM sales WHERE store_id = 1 AND sales_date >= DATE '2025-09-01' AND sales_date < DATE '2025-10-01'
    GROUP BY ALL
),
r AS (SELECT product_id, product_name, total_quantity, total_presales, total_revenue, """ + _RATES + """ FROM g)
SELECT r.* EXCLUDE (cost_rate_variance),
       CASE WHEN margin_erosion_rate > 15 THEN 'over_promoted' WHEN actual_gross_margin_rate < 40 THEN 'low_margin'
            ELSE 'normal' END AS warning
FROM r
""")

CROSS_BRAND_COMPARISON_SQL = _sales_sql(""",
m AS (
    SELECT store_id, store_brand_id, date_trunc('month', sales_date) AS month, product_id,
           CAST(sum(presales_amount) AS DOUBLE) AS P, CAST(sum(product_revenue) AS DOUBLE) AS R,
           CAST(sum(cost) AS DOUBLE) AS K, sum(product_revenue) AS revenue
    FROM sales WHERE sales_date >= DATE '2025-09-01' AND sales_date < DATE '2025-11-01'
                     AND store_brand_id IS NOT NULL
    GROUP BY ALL
),
r AS (SELECT store_brand_id, product_id, revenue, """ + _RATES + """ FROM m)
SELECT store_brand_id AS brand_id, product_id, avg(standard_cost_rate) AS avg_standard_cost_rate,
       avg(actual_cost_rate) AS avg_actual_cost_rate, avg(actual_gross_margin_rate) AS avg_actual_gross_margin_rate,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue
FROM r GROUP BY ALL
""")

INGREDIENT_COST_SUMMARY_SQL = _sales_sql(""",
per_root AS (
    SELECT root_product_id, ingredient_id, sum(total_quantity) AS q, sum(total_cost) AS c FROM bom GROUP BY ALL
)
SELECT CAST(date_trunc('month', s.sales_date) AS DATE) AS month, s.store_id, b.ingredient_id,
       sum(CAST(s.sales_quantity AS DOUBLE) * b.q) AS usage_quantity,
       sum(CAST(s.sales_quantity AS DOUBLE) * b.c) AS usage_cost,
       sum(CAST(s.sales_quantity AS DOUBLE) * b.c) / NULLIF(sum(CAST(s.sales_quantity AS DOUBLE) * b.q), 0)
           AS avg_unit_cost,
       count(*) AS use_count
FROM sales s JOIN per_root b ON b.root_product_id = s.product_id
GROUP BY ALL
""")

CROSS_STORE_COMPARISON_SQL = "WITH daily AS (" + DUAL_COST_RATE_DAILY_SQL + """),
per AS (
    SELECT strftime(d.sales_date, '%Y-%m') AS year_month, p.product_name,
           max(CASE WHEN d.store_id = 1 THEN d.actual_cost_rate END) AS store1_cost_rate,
           max(CASE WHEN d.store_id = 2 THEN d.actual_cost_rate END) AS store2_cost_rate
    FROM daily d JOIN product p ON p.product_id = d.product_id GROUP BY 1, 2
)
SELECT *, abs(store1_cost_rate - store2_cost_rate) AS rate_difference FROM per
"""

COST_VARIANCE_ANALYSIS_SQL = "WITH theo AS (" + INGREDIENT_COST_SUMMARY_SQL + """),
act AS (
    SELECT CAST(date_trunc('month', transaction_time) AS DATE) AS month, warehouse_id AS store_id,
           product_id AS ingredient_id, sum(CAST(-quantity AS DOUBLE)) AS actual
    FROM (SELECT DISTINCT * FROM inventory_transaction) WHERE transaction_type IN ('consume', 'waste') GROUP BY ALL
),
j AS (
    SELECT COALESCE(t.month, a.month) AS month, COALESCE(t.store_id, a.store_id) AS store_id,
           COALESCE(t.ingredient_id, a.ingredient_id) AS ingredient_id,
           COALESCE(t.usage_quantity, 0) AS theoretical_quantity, COALESCE(a.actual, 0) AS actual_quantity
    FROM theo t FULL JOIN act a ON t.month = a.month AND t.store_id = a.store_id AND t.ingredient_id = a.ingredient_id
)
SELECT j.*, actual_quantity - theoretical_quantity AS variance_quantity,
       round((actual_quantity - theoretical_quantity) / NULLIF(theoretical_quantity, 0) * 100, 2) AS variance_rate,
       (actual_quantity - theoretical_quantity) * CAST(p.current_cost AS DOUBLE) AS variance_cost,
       CASE WHEN actual_quantity - theoretical_quantity > 0 THEN 'unfavourable'
            WHEN actual_quantity - theoretical_quantity < 0 THEN 'favourable' ELSE 'neutral' END AS status
FROM j LEFT JOIN product p ON p.product_id = j.ingredient_id
"""

SALES_SUMMARY_ROLLUP_SQL = _sales_sql(""",
periods AS (
    SELECT 'day' AS period_type, sales_date AS period_start, * FROM sales
    UNION ALL SELECT 'week', CAST(date_trunc('week', sales_date) AS DATE), * FROM sales
    UNION ALL SELECT 'month', CAST(date_trunc('month', sales_date) AS DATE), * FROM sales
),
cube AS (
    SELECT period_type, period_start, store_id, product_id,
           CAST(sum(sales_quantity) AS DECIMAL(20,2)) AS quantity, CAST(sum(presales_amount) AS DECIMAL(20,2)) AS presales,
           CAST(sum(product_revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(cost) AS DECIMAL(20,2)) AS cost
    FROM periods GROUP BY GROUPING SETS ((period_type, period_start, store_id, product_id),
                                         (period_type, period_start, product_id))
)
SELECT c.*, round(CAST(c.cost AS DOUBLE) / NULLIF(CAST(c.revenue AS DOUBLE), 0) * 100, 2) AS actual_cost_rate,
       round(CAST(c.revenue - p.revenue AS DOUBLE) / NULLIF(CAST(p.revenue AS DOUBLE), 0) * 100, 2)
           AS revenue_growth_rate
FROM cube c LEFT JOIN cube p
  ON p.period_type = c.period_type AND p.product_id = c.product_id AND p.store_id IS NOT DISTINCT FROM c.store_id
 AND p.period_start = CASE c.period_type WHEN 'day' THEN c.period_start - INTERVAL 1 DAY
                                         WHEN 'week' THEN c.period_start - INTERVAL 7 DAY
                                         ELSE c.period_start - INTERVAL 1 MONTH END
""")
