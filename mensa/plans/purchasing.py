"""Purchasing decisions from current prices: what issues were worth, what
new variance limits change, what to buy for the coming week, and what prices
do to the menu."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.functions import rules as R
from mensa.operators.dedup import distinct_by
from mensa.operators.scan import carry_forward
from mensa.operators.stage import read_partitions, stage
from mensa.plans.catalog import convert_units
from mensa.plans.finance import sales_rows
from mensa.plans.prices import PRICE_CTES, PriceViews, category_limits, derive_prices, ingredient_current_price, latest_price
from mensa.plans.recipes import MENU_COST_CTES, bom_table, explode_bom, unit_cost_table
from mensa.session import exists, new_output_path
from mensa.sources.tables import Tables

ISSUE_TYPES = ("consume", "waste")


def issue_valuation(moves: DataFrame, approved: DataFrame) -> DataFrame:
    """What each issue from stock was worth at the purchase price in force at its store on that day.

    Issues and prices are put in one row of time per (warehouse, product), and
    the last price is carried forward to the issues after it.  Nothing is joined,
    and a product that most stores use all day is split by the hour."""
    issues = moves.where(F.col("transaction_type").isin(*ISSUE_TYPES)).select(
        "warehouse_id", "product_id", F.col("transaction_time").alias("_at"), "transaction_id", "quantity")
    price = F.struct("recorded_at", "price_id", "price_date", F.col("base_unit_price").alias("unit_price"))
    priced = approved.where(F.col("base_unit_price") > 0).select(
        F.col("store_id").alias("warehouse_id"), "product_id", F.col("price_date").cast("timestamp_ntz").alias("_at"), price.alias("_price"))
    # At midnight prices come first; of one day's prices the last recorded holds.
    both = issues.unionByName(priced, allowMissingColumns=True).withColumns(
        {"_kind": F.col("transaction_id").isNotNull(), "_entry": F.struct("_price.recorded_at", "_price.price_id")})
    rows = carry_forward(both, ["warehouse_id", "product_id"], ["_at", "_kind", "_entry"], ["_price"], F.date_trunc("hour", "_at"))
    return rows.where("_kind").select("transaction_id", "_price.price_id", "_price.price_date", "_price.unit_price",
                                      (-F.col("quantity").cast("double") * F.col("_price.unit_price")).alias("issue_value"))


def issue_valuation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    moves = t.inventory_transaction.select("transaction_id", "warehouse_id", "product_id", "transaction_type", "transaction_time", "quantity")
    return issue_valuation(distinct_by(moves, "transaction_id"), PriceViews(t).approved())


def issue_last_cost(moves: DataFrame) -> DataFrame:
    """Each issue with the last unit cost that its own warehouse paid for the product, and the cost of the issue."""
    rows = carry_forward(moves, ["warehouse_id", "product_id"], ["transaction_time", "transaction_id"], ["unit_cost"],
                         F.date_trunc("hour", "transaction_time"))
    return rows.where(F.col("transaction_type").isin(*ISSUE_TYPES)).select(
        "transaction_id", "warehouse_id", "product_id", F.col("unit_cost").alias("last_cost"),
        (-F.col("quantity") * F.col("unit_cost")).cast("decimal(24,4)").alias("issue_cost"))


def issue_last_cost_job(spark: SparkSession, root: str) -> DataFrame:
    columns = ("transaction_id", "warehouse_id", "product_id", "transaction_type", "transaction_time", "quantity", "unit_cost")
    return issue_last_cost(distinct_by(Tables(spark, root).inventory_transaction.select(*columns), "transaction_id"))


# --------------------------------------------------------------------------
# new variance limits

# Limits in percent: warning and critical, above and below the standard price.
LIMIT_COLUMNS = ("warning_upper_rate", "critical_upper_rate", "warning_lower_rate", "critical_lower_rate")
LEVEL_COLUMNS = ("price_id", "product_id", "variance_rate", "variance_level")


def replace_limits(threshold: DataFrame, changes: DataFrame) -> DataFrame:
    """The threshold table with one active row for each category in ``changes`` (``category_id`` and the limits)."""
    kept = threshold.join(changes.select("category_id"), "category_id", "left_anti").select(*threshold.columns)
    named = threshold.where("category_id is not null").groupBy("category_id").agg(
        F.min("threshold_id").alias("threshold_id"), F.min("category_name").alias("category_name"))
    highest = threshold.select(F.coalesce(F.max("threshold_id"), F.lit(0))).scalar()
    new = changes.join(named, "category_id", "left").withColumn("threshold_id", F.coalesce("threshold_id", highest + F.col("category_id")))
    new = new.withColumns({"is_active": F.lit(True), "category_name": F.coalesce("category_name", F.lit(""))})
    return kept.unionByName(new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in threshold.schema]))


class VarianceLevels:
    """Lasting tables of variance limits and of every price's level, the latter in one partition per category.

    New limits touch only the partitions of their categories.  Both tables are
    written aside first; applying the same limits again changes nothing."""

    def __init__(self, t: Tables, folder: str):
        self.t, self.spark = t, t.spark
        self.threshold_path, self.level_path = f"{folder}/price_threshold", f"{folder}/variance_level"
        if not exists(self.spark, self.threshold_path):
            t.price_threshold.write.mode("error").parquet(self.threshold_path)
        if not exists(self.spark, self.level_path):
            self.levels(t.price_threshold).write.partitionBy("_part").mode("error").parquet(self.level_path)

    def levels(self, threshold: DataFrame, categories: list[int] | None = None) -> DataFrame:
        """Every price's level under some limits; of all categories or of the named ones."""
        t, product = self.t, self.t.product
        if categories is not None:
            product = product.where(F.col("category_id").isin(categories))
        limits = t.dim("product", category_limits(threshold, product))
        sku = t.product_sku if categories is None else t.product_sku.join(product.select("product_id"), "product_id", "left_semi")
        prices = t.store_purchase_price if categories is None else t.store_purchase_price.join(t.dim("product_sku", sku.select("sku_id")), "sku_id", "left_semi")
        derived = derive_prices(prices, t.dim("product_sku", sku), t.dim("product", product), limits)
        return derived.select(*LEVEL_COLUMNS, F.coalesce("category_id", F.lit(-1)).alias("_part"))

    def apply(self, changes: DataFrame) -> DataFrame:
        """Put new limits in force and return the prices whose level changes."""
        categories = [r.category_id for r in changes.select("category_id").distinct().collect()]
        threshold = stage(replace_limits(self.spark.read.parquet(self.threshold_path), changes), "new_threshold")
        new = stage(self.levels(threshold, categories), "new_levels")
        schema = new.schema
        old = read_partitions(self.spark, self.level_path, schema, categories).select("price_id", F.col("variance_level").alias("old_level"))
        changed = stage(new.join(old, "price_id").where("variance_level <> old_level").select(
            "price_id", "product_id", "variance_rate", "old_level", F.col("variance_level").alias("new_level")), "changed_levels")
        threshold.write.mode("overwrite").parquet(self.threshold_path)
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(self.level_path)
        return changed


def threshold_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Tighten the limits of two categories; writes the threshold table and all levels, returns the prices that change level."""
    changes = spark.createDataFrame([(6, 10, 15, -5, -10), (7, 10, 15, -5, -10)], "category_id bigint, " + ", ".join(f"{c} int" for c in LIMIT_COLUMNS))
    return VarianceLevels(Tables(spark, root), new_output_path(spark, "threshold_refresh")).apply(changes)


# --------------------------------------------------------------------------
# purchases for the coming week


def in_base_units(recipe_line: DataFrame, product: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recipe lines with their quantity in the ingredient's base unit, and those left out for lack of a rule."""
    converted, rejects = convert_units(recipe_line, product)
    lines = recipe_line.drop("quantity", "unit_code").join(converted.select(
        "recipe_id", "line_no", F.col("base_quantity").alias("quantity"), F.col("base_unit").alias("unit_code")), ["recipe_id", "line_no"])
    return lines.select(*recipe_line.columns), rejects


def purchase_plan(sold: DataFrame, bom: DataFrame, moves: DataFrame, sku: DataFrame, latest: DataFrame, weeks: int = 4) -> DataFrame:
    """Raw material that each store lacks for an average week of ``sold``, in whole packs with their price.

    ``sold`` holds ``weeks`` weeks of sales rows and ``moves`` all movements up to
    the day of the plan.  Sales are summed per store and product before they meet
    the recipes."""
    per_unit = bom.groupBy(F.col("root_product_id").alias("product_id"), "ingredient_id").agg(F.sum("total_quantity").alias("unit_quantity"))
    totals = sold.groupBy("store_id", "product_id").agg(F.sum(R.dbl(F.col("sales_quantity"))).alias("sold"))
    use = totals.join(per_unit, "product_id").groupBy("store_id", "ingredient_id").agg((F.sum(F.col("sold") * F.col("unit_quantity")) / weeks).alias("expected_use"))
    stock = moves.groupBy(F.col("warehouse_id").alias("store_id"), F.col("product_id").alias("ingredient_id")).agg(F.sum("quantity").alias("on_hand"))
    rows = use.join(stock, ["store_id", "ingredient_id"], "left")
    rows = rows.withColumn("on_hand", F.coalesce("on_hand", F.lit(0)).cast("decimal(22,3)"))
    rows = rows.withColumn("need", F.col("expected_use") - F.greatest(R.dbl(F.col("on_hand")), F.lit(0.0))).where("need > 0")
    packs = sku.where("is_active and is_default and base_unit_quantity > 0").groupBy(F.col("product_id").alias("ingredient_id")).agg(
        F.min("sku_id").alias("sku_id"), F.min_by("base_unit_quantity", "sku_id").alias("_size"))
    rows = rows.join(packs, "ingredient_id", "left").join(latest.select("store_id", "sku_id", "purchase_price"), ["store_id", "sku_id"], "left")
    count = F.ceil(F.col("need") / R.dbl(F.col("_size"))).cast("bigint")
    return rows.select("store_id", "ingredient_id", "expected_use", "on_hand", "need", "sku_id", count.alias("packs"),
                       (count * F.col("purchase_price")).cast("decimal(30,4)").alias("amount"))


def purchase_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Plan for the first week of 2026; writes the recipe lines that no rule converts as a report."""
    t = Tables(spark, root)
    lines, rejects = in_base_units(t.recipe_line, t.dim("product"))
    rejects.write.mode("error").parquet(new_output_path(spark, "purchase_plan_rejects"))
    bom = stage(explode_bom(lines, t.dim("product")), "purchase_plan_bom")
    sold = sales_rows(t.sales_detail.where("sales_date between '2025-12-04' and '2025-12-31'"), t.dim("store"), t.dim("product"),
                      t.dim("product", t.product.select("product_id", F.lit(0.0).alias("unit_cost"))))
    moves = t.inventory_transaction.where("transaction_time < '2026-01-01'").select("transaction_id", "warehouse_id", "product_id", "quantity")
    return purchase_plan(sold, bom, distinct_by(moves, "transaction_id"), t.dim("product_sku"), latest_price(PriceViews(t).latest()))


# --------------------------------------------------------------------------
# what current prices do to the menu


def menu_price_impact(product: DataFrame, unit_cost: DataFrame, bom: DataFrame, current: DataFrame) -> DataFrame:
    """Cost and margin of every dish at standard cost and at current purchase prices, and the ingredient that adds most."""
    ratio = F.when((F.col("current_cost") != 0) & F.col("current_price").isNotNull(), F.col("current_price") / R.dbl(F.col("current_cost")))
    ratios = product.join(current.select("product_id", "current_price"), "product_id", "left").select(
        F.col("product_id").alias("ingredient_id"), F.coalesce(ratio, F.lit(1.0)).alias("ratio"))
    costs = bom.groupBy(F.col("root_product_id").alias("product_id"), "ingredient_id").agg(F.sum("total_cost").alias("cost")).join(ratios, "ingredient_id")
    rise = F.col("cost") * F.col("ratio") - F.col("cost")
    dish = costs.groupBy("product_id").agg(
        F.sum(F.col("cost") * F.col("ratio")).alias("purchase_cost"),
        F.max_by("ingredient_id", F.when(rise > 0, F.struct(rise, -F.col("ingredient_id")))).alias("main_driver_id"))
    rows = product.where("is_active and is_saleable").join(unit_cost.where("has_recipe"), "product_id").join(dish, "product_id", "left")
    price = F.when(F.col("selling_price") > 0, R.dbl(F.col("selling_price")))
    purchase = F.coalesce("purchase_cost", F.lit(0.0))
    return rows.select("product_id", F.col("unit_cost").alias("standard_cost"), purchase.alias("purchase_cost"),
                       ((price - F.col("unit_cost")) / price * 100).alias("margin_before"), ((price - purchase) / price * 100).alias("margin_after"), "main_driver_id")


def menu_price_impact_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    current = ingredient_current_price(PriceViews(t).approved(), t.dim("product"), "2025-12-31")
    return menu_price_impact(t.product, unit_cost_table(t), bom_table(t), current)


# --------------------------------------------------------------------------
# reference SQL (DuckDB)

# Each price holds until the next price date of its store and product.
ISSUE_VALUATION_SQL = "WITH " + PRICE_CTES + """,
days AS (
    SELECT * FROM approved WHERE base_unit_price > 0
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id, price_date ORDER BY recorded_at DESC, price_id DESC) = 1
),
held AS (SELECT *, lead(price_date) OVER (PARTITION BY store_id, product_id ORDER BY price_date) AS until FROM days)
SELECT i.transaction_id, d.price_id, d.price_date, d.base_unit_price AS unit_price, -CAST(i.quantity AS DOUBLE) * d.base_unit_price AS issue_value
FROM (SELECT DISTINCT * FROM inventory_transaction WHERE transaction_type IN ('consume', 'waste')) i
LEFT JOIN held d ON d.store_id = i.warehouse_id AND d.product_id = i.product_id AND d.price_date <= CAST(i.transaction_time AS DATE)
     AND (d.until IS NULL OR d.until > CAST(i.transaction_time AS DATE))
"""

# The last known unit cost by a plain window over the whole item.
ISSUE_LAST_COST_SQL = """
WITH costed AS (
    SELECT *, last_value(unit_cost IGNORE NULLS) OVER (PARTITION BY warehouse_id, product_id ORDER BY transaction_time, transaction_id) AS last_cost
    FROM (SELECT DISTINCT * FROM inventory_transaction)
)
SELECT transaction_id, warehouse_id, product_id, last_cost, CAST(-quantity * last_cost AS DECIMAL(24,4)) AS issue_cost
FROM costed WHERE transaction_type IN ('consume', 'waste')
"""

# Levels before and after the limits of categories 6 and 7 change.
THRESHOLD_REFRESH_SQL = "WITH " + PRICE_CTES + """,
changed AS (
    SELECT price_id, product_id, variance_rate, variance_level AS old_level,
           CASE WHEN variance_rate >= 15 THEN 'critical' WHEN variance_rate >= 10 THEN 'high' WHEN variance_rate <= -10 THEN 'critical_low'
                WHEN variance_rate <= -5 THEN 'low' WHEN variance_rate >= 5 THEN 'medium' ELSE 'normal' END AS new_level
    FROM priced WHERE category_id IN (6, 7) AND variance_rate IS NOT NULL
)
SELECT * FROM changed WHERE old_level <> new_level
"""

# Four weeks of sales exploded row by row, with every recipe line in base units.
PURCHASE_PLAN_SQL = "WITH RECURSIVE " + MENU_COST_CTES.replace("""    SELECT * FROM recipe_line WHERE line_no IS NOT NULL
    QUALIFY""", """    SELECT r.* REPLACE (r.quantity * CASE WHEN r.unit_code = b.base_unit THEN 1 ELSE c.factor END AS quantity)
    FROM recipe_line r JOIN product b ON b.product_id = r.ingredient_id
    LEFT JOIN (VALUES ('kg', 'g', 1000), ('jin', 'g', 500), ('liang', 'g', 50), ('l', 'ml', 1000)) c(unit, base, factor)
         ON c.unit = r.unit_code AND c.base = b.base_unit
    WHERE line_no IS NOT NULL AND (r.unit_code = b.base_unit OR c.factor IS NOT NULL)
    QUALIFY""") + ", " + PRICE_CTES + """,
use AS (
    SELECT s.store_id, b.ingredient_id, sum(CAST(d.sales_quantity AS DOUBLE) * b.total_quantity) / 4 AS expected_use
    FROM (SELECT DISTINCT * FROM sales_detail WHERE sales_date BETWEEN '2025-12-04' AND '2025-12-31' AND is_refunded = false) d
    JOIN store s ON s.store_code = d.store_code JOIN product p ON p.product_code = d.product_code JOIN bom b ON b.root_product_id = p.product_id
    GROUP BY ALL
),
stock AS (SELECT warehouse_id, product_id, sum(quantity) AS on_hand FROM (SELECT DISTINCT * FROM inventory_transaction)
          WHERE transaction_time < DATE '2026-01-01' GROUP BY ALL),
needs AS (
    SELECT u.*, CAST(coalesce(s.on_hand, 0) AS DECIMAL(22,3)) AS on_hand, u.expected_use - greatest(coalesce(s.on_hand, 0), 0)::DOUBLE AS need
    FROM use u LEFT JOIN stock s ON s.warehouse_id = u.store_id AND s.product_id = u.ingredient_id
),
packs AS (SELECT * FROM product_sku WHERE is_active AND is_default AND base_unit_quantity > 0 QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sku_id) = 1)
SELECT n.store_id, n.ingredient_id, n.expected_use, n.on_hand, n.need, k.sku_id, CAST(ceil(n.need / k.base_unit_quantity::DOUBLE) AS BIGINT) AS packs,
       CAST(CAST(ceil(n.need / k.base_unit_quantity::DOUBLE) AS BIGINT) * l.purchase_price AS DECIMAL(30,4)) AS amount
FROM needs n LEFT JOIN packs k ON k.product_id = n.ingredient_id LEFT JOIN latest l ON l.store_id = n.store_id AND l.sku_id = k.sku_id
WHERE n.need > 0
"""

# Every dish's exploded cost, ingredient by ingredient, at the newest approved price of each.
MENU_PRICE_IMPACT_SQL = "WITH RECURSIVE " + MENU_COST_CTES + ", " + PRICE_CTES + """,
newest AS (
    SELECT product_id, base_unit_price FROM approved WHERE base_unit_price > 0 AND price_date <= DATE '2025-12-31'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY price_date DESC, recorded_at DESC, price_id DESC) = 1
),
parts AS (
    SELECT b.root_product_id, b.ingredient_id, sum(b.total_cost) AS cost, sum(b.total_cost) * coalesce(any_value(n.base_unit_price / nullif(p.current_cost, 0)::DOUBLE), 1) AS new_cost
    FROM bom b JOIN product p ON p.product_id = b.ingredient_id LEFT JOIN newest n ON n.product_id = p.product_id GROUP BY ALL
),
dish AS (
    SELECT root_product_id, sum(new_cost) AS purchase_cost,
           first(ingredient_id ORDER BY new_cost - cost DESC, ingredient_id) FILTER (WHERE new_cost > cost) AS main_driver_id
    FROM parts GROUP BY ALL
)
SELECT p.product_id, u.unit_cost AS standard_cost, coalesce(d.purchase_cost, 0) AS purchase_cost,
       CASE WHEN p.selling_price > 0 THEN (p.selling_price::DOUBLE - u.unit_cost) / p.selling_price::DOUBLE * 100 END AS margin_before,
       CASE WHEN p.selling_price > 0 THEN (p.selling_price::DOUBLE - coalesce(d.purchase_cost, 0)) / p.selling_price::DOUBLE * 100 END AS margin_after,
       d.main_driver_id
FROM product p JOIN unit_cost u ON u.product_id = p.product_id AND u.has_recipe LEFT JOIN dish d ON d.root_product_id = p.product_id
WHERE p.is_active AND p.is_saleable
"""
