"""Purchase prices: keyed merge, variance against standard cost, and the
vertical (against standard) and horizontal (across stores) comparisons.

The price table grows with stores and days; SKU, product and threshold
tables are menu-sized and broadcast after a size check.  "Latest per key"
is a max-by aggregation with a map-side partial step, never a sort of all
rows of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mensa.functions import rules as R
from mensa.operators.dedup import latest_by
from mensa.operators.stage import stage
from mensa.session import exists, new_output_path, table_path
from mensa.sources.tables import Tables

# Base units per purchase unit, applied when the SKU gives no base quantity
# and the product is stocked in grams.
GRAM_UNITS = {"kg": 1000, "jin": 500}


def merge_prices(prices: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per (store, SKU, date): the latest recorded, then highest id."""
    rows = prices if current is None else current.unionByName(prices.select(*current.columns))
    return latest_by(rows, ["store_id", "sku_id", "price_date"], ["recorded_at", "price_id"])


def category_limits(threshold: DataFrame, product: DataFrame) -> DataFrame:
    """Variance limits in force per product category: the category's own
    active row with the lowest id, else the lowest active default row."""
    active = threshold.where(F.coalesce("is_active", F.lit(False)))
    limit_cols = ["warning_upper_rate", "critical_upper_rate", "warning_lower_rate", "critical_lower_rate"]
    own = (active.where(F.col("category_id").isNotNull()).groupBy("category_id")
           .agg(F.min_by(F.struct(*limit_cols), "threshold_id").alias("own")))
    default = (active.where(F.col("category_id").isNull())
               .select(F.min_by(F.struct(*limit_cols), "threshold_id")).scalar())
    cats = product.select("category_id").distinct()
    out = cats.join(own, "category_id", "left").withColumn("dflt", default)
    picked = F.coalesce(F.col("own"), F.col("dflt"))
    return out.select(
        "category_id", *[picked[c].alias(c) for c in limit_cols],
        F.when(F.col("own").isNotNull(), "category").when(F.col("dflt").isNotNull(), "default")
        .otherwise("missing").alias("source"))


def derive_prices(prices: DataFrame, sku: DataFrame, product: DataFrame, limits: DataFrame) -> DataFrame:
    """Base-unit price, standard price, variance, rate and category-aware level."""
    s = sku.select("sku_id", F.col("product_id"), "sku_code", "base_unit_quantity")
    p = product.select("product_id", "category_id", "category_name", "base_unit", "current_cost")
    rows = prices.join(s, "sku_id", "left").join(p, "product_id", "left").join(limits, "category_id", "left")
    unit = F.lower(F.trim("purchase_unit"))
    gram_factor = None
    for name, factor in GRAM_UNITS.items():
        cond = (unit == name) & (F.col("base_unit") == "g")
        gram_factor = F.when(cond, F.lit(factor)) if gram_factor is None else gram_factor.when(cond, F.lit(factor))
    base_qty = F.when(F.col("base_unit_quantity") > 0, F.col("base_unit_quantity").cast("decimal(10,3)")) \
        .otherwise(gram_factor.cast("decimal(10,3)"))
    base_price = F.round(F.col("purchase_price") / base_qty, 6).cast("double")
    out = rows.withColumn("base_unit_price", base_price).withColumn("standard_price", F.col("current_cost"))
    variance = F.col("base_unit_price") - R.dbl(F.col("standard_price"))
    out = out.withColumn("price_variance", variance).withColumn(
        "variance_rate", R.pct(F.col("price_variance"), F.col("standard_price")))
    level = R.variance_level(F.col("variance_rate"), F.col("warning_upper_rate"), F.col("critical_upper_rate"),
                             F.col("warning_lower_rate"), F.col("critical_lower_rate"))
    return out.withColumn("variance_level", level)


DERIVED_COLUMNS = ("price_id", "store_id", "sku_id", "product_id", "price_date", "base_unit_price",
                   "standard_price", "price_variance", "variance_rate", "variance_level")


class PriceViews:
    def __init__(self, t: Tables):
        self.t = t

    def limits(self) -> DataFrame:
        t = self.t
        return t.dim("product", category_limits(t.price_threshold, t.product))

    def derived(self, prices: DataFrame) -> DataFrame:
        t = self.t
        return derive_prices(prices, t.dim("product_sku"), t.dim("product"), self.limits())

    def merged(self) -> DataFrame:
        return self.derived(merge_prices(self.t.store_purchase_price))

    def approved(self) -> DataFrame:
        return self.merged().where(R.is_approved(F.col("status")))

    def latest(self, require_base_price: bool = False) -> DataFrame:
        rows = self.approved()
        if require_base_price:
            rows = rows.where(F.col("base_unit_price").isNotNull())
        return latest_by(rows, ["store_id", "sku_id"], "price_date")


def price_vs_standard(approved: DataFrame, store: DataFrame) -> DataFrame:
    rows = approved.join(store.select("store_id", "store_code"), "store_id").where(F.col("sku_code").isNotNull())
    return rows.select("store_id", "sku_id", "price_date", "store_code", "sku_code", "product_id",
                       "category_name", "purchase_price", "base_unit_price", "standard_price",
                       "price_variance", "variance_rate", "variance_level").orderBy(
        "store_code", "sku_code", F.col("price_date").desc())


def latest_price(latest: DataFrame) -> DataFrame:
    return latest.select("store_id", "sku_id", "price_date", "price_id", "purchase_price",
                         "base_unit_price", "variance_rate", "variance_level")


def price_vs_stores(latest: DataFrame, store: DataFrame) -> DataFrame:
    """Each store's latest price against all stores' latest prices of the SKU.

    The per-SKU statistics are window aggregates over the SKU's latest rows
    (one per store), so the price pipeline runs once and each window holds
    at most one row per store.  Latest rows are unique per store and SKU, so
    counting priced rows counts distinct stores."""
    branded = store.where(F.col("brand_id").isNotNull()).select("store_id")
    rows = latest.join(branded, "store_id").select("store_id", "sku_id", "base_unit_price")
    w = Window.partitionBy("sku_id")
    b = F.col("base_unit_price")
    valid = F.when(b > 0, b)
    out = rows.select(
        "store_id", "sku_id", "base_unit_price",
        F.count(valid).over(w).alias("store_count"), F.avg(valid).over(w).alias("avg_price"),
        F.min(valid).over(w).alias("min_price"), F.max(valid).over(w).alias("max_price"),
        F.stddev_samp(valid).over(w).alias("stddev_price"))
    out = out.withColumn("store_count", F.when(F.col("store_count") > 0, F.col("store_count")).cast("bigint"))
    avg = F.col("avg_price")
    position = (F.when(b == F.col("min_price"), "lowest").when(b == F.col("max_price"), "highest")
                .when(b < avg, "below_average").when(b > avg, "above_average").otherwise("near_average"))
    return out.select(
        "store_id", "sku_id", "base_unit_price", "store_count", "avg_price", "min_price", "max_price",
        "stddev_price",
        F.when(avg > 0, F.round((F.col("max_price") - F.col("min_price")) / avg * 100, 2))
        .when(avg.isNotNull(), F.lit(0.0)).alias("dispersion_rate"),
        position.alias("position"),
        F.when(avg > 0, F.round((b - avg) / avg * 100, 2)).alias("diff_from_avg_rate"))


def price_matrix(latest_with_price: DataFrame, sku: DataFrame, stores: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    active = sku.where(F.coalesce("is_active", F.lit(False))).select("sku_id")
    rows = latest_with_price.join(active, "sku_id")
    avg = F.avg("base_unit_price")
    agg = rows.groupBy("sku_id").agg(
        *[F.max(F.when(F.col("store_id") == s, F.col("base_unit_price"))).alias(f"store_{s}_price") for s in stores],
        F.countDistinct("store_id").cast("bigint").alias("store_count"),
        F.min("base_unit_price").alias("min_price"), F.max("base_unit_price").alias("max_price"),
        avg.alias("avg_price"), F.max("price_date").alias("latest_price_date"))
    a = F.col("avg_price")
    return agg.select(
        "sku_id", *[f"store_{s}_price" for s in stores], "store_count", "min_price", "max_price", "avg_price",
        F.when(a > 0, (F.col("max_price") - F.col("min_price")) / a * 100).otherwise(F.lit(0.0))
        .alias("dispersion_rate"), "latest_price_date")


def price_anomalies(approved: DataFrame) -> DataFrame:
    rows = approved.where(F.col("variance_level").isin(*R.ANOMALY_LEVELS))
    return rows.select("store_id", "sku_id", "price_date", "variance_rate", "variance_level",
                       R.severity(F.col("variance_level")).cast("int").alias("severity")).orderBy(
        "severity", F.col("price_date").desc(), "store_id", "sku_id")


def price_history_change(approved: DataFrame) -> DataFrame:
    """Previous approved base-unit price per store and SKU, and the change.

    The lag runs over one store's observations of one SKU, which is bounded
    by the number of days in the history."""
    w = Window.partitionBy("store_id", "sku_id").orderBy("price_date")
    prev = F.lag("base_unit_price").over(w)
    out = approved.select("store_id", "sku_id", "price_date", "base_unit_price").withColumn("previous_price", prev)
    return out.withColumn("change_rate", F.when(
        F.col("previous_price") > 0,
        F.round((F.col("base_unit_price") - F.col("previous_price")) / F.col("previous_price") * 100, 2)))


def store_price_health(approved: DataFrame, store: DataFrame) -> DataFrame:
    stores = store.where(F.coalesce("is_active", F.lit(False)) & F.col("brand_id").isNotNull()).select("store_id")
    lvl = F.col("variance_level")
    agg = approved.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total_prices"),
        F.count_if(lvl == "critical").alias("critical_count"),
        F.count_if(lvl == "high").alias("high_count"),
        F.count_if(lvl == "medium").alias("medium_count"),
        F.count_if(lvl == "normal").alias("normal_count"),
        F.count_if(lvl.isin("low", "medium_low")).alias("low_count"),
        F.count_if(lvl == "critical_low").alias("critical_low_count"),
        F.round(F.avg("variance_rate"), 2).alias("avg_variance_rate"),
        F.max("price_date").alias("latest_price_date"))
    out = stores.join(agg, "store_id", "left")
    counts = ["total_prices", "critical_count", "high_count", "medium_count", "normal_count", "low_count",
              "critical_low_count"]
    anomalies = F.col("critical_count") + F.col("high_count") + F.col("critical_low_count")
    health = F.greatest(F.lit(0), 100 - 20 * F.col("critical_count") - 10 * F.col("high_count")
                        - 15 * F.col("critical_low_count") - 5 * F.col("low_count"))
    return out.select(
        "store_id", *[F.col(c).cast("bigint").alias(c) for c in counts],
        F.coalesce(R.pct(anomalies, F.col("total_prices")), F.lit(0.0)).alias("anomaly_rate"),
        "avg_variance_rate", "latest_price_date",
        F.when(F.col("total_prices").isNotNull(), health).cast("bigint").alias("health_score"))


def category_price_overview(approved: DataFrame, product: DataFrame, threshold: DataFrame) -> DataFrame:
    cats = product.select("category_id").distinct()
    lvl = F.col("variance_level")
    agg = approved.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.countDistinct("sku_id").alias("sku_count"),
        F.count(F.lit(1)).alias("price_count"),
        F.count_if(lvl.isin("critical", "high", "critical_low")).alias("anomaly_count"),
        F.avg("variance_rate").alias("_avg"), F.avg(F.abs("variance_rate")).alias("_avg_abs"))
    limit_cols = ["warning_upper_rate", "critical_upper_rate", "warning_lower_rate", "critical_lower_rate"]
    own = (threshold.where(F.coalesce("is_active", F.lit(False)) & F.col("category_id").isNotNull())
           .groupBy("category_id").agg(F.min_by(F.struct(*limit_cols), "threshold_id").alias("own")))
    out = cats.join(agg, "category_id", "left").join(own, "category_id", "left")
    zero = F.lit(0)
    return out.select(
        "category_id",
        F.coalesce("sku_count", zero).cast("bigint").alias("sku_count"),
        F.coalesce("price_count", zero).cast("bigint").alias("price_count"),
        F.coalesce("anomaly_count", zero).cast("bigint").alias("anomaly_count"),
        F.coalesce(R.pct(F.col("anomaly_count"), F.col("price_count")), F.lit(0.0)).alias("anomaly_rate"),
        F.coalesce(F.round("_avg", 2), F.lit(0.0)).alias("avg_variance_rate"),
        F.coalesce(F.round("_avg_abs", 2), F.lit(0.0)).alias("avg_abs_variance_rate"),
        *[F.col("own")[c].alias(c) for c in limit_cols])


def price_compare_one_day(merged: DataFrame, sku: DataFrame, store: DataFrame, product_id: int) -> DataFrame:
    """Prices of one SKU across stores on one date (the product's lowest
    default SKU, on the newest date with a price row), cheapest first."""
    target = (sku.where((F.col("product_id") == product_id) & F.coalesce("is_default", F.lit(False)))
              .agg(F.min("sku_id").alias("sku_id")))
    # ``target`` and ``day`` are global aggregates: exactly one row each.
    rows = merged.join(F.broadcast(target), "sku_id")
    day = rows.agg(F.max("price_date").alias("price_date"))
    picked = rows.join(F.broadcast(day), "price_date")
    return picked.join(store.select("store_id", "store_code"), "store_id").select(
        "store_id", "store_code", "purchase_price", "base_unit_price", "variance_rate", "status").orderBy(
        F.col("base_unit_price").asc_nulls_last(), "store_id")


def supplier_price_history(merged: DataFrame) -> DataFrame:
    """Effective-dated price per SKU and supplier (SCD2 style)."""
    rows = merged.where(R.is_approved(F.col("status")) & F.col("supplier_id").isNotNull()
                        & F.col("purchase_price").isNotNull())
    daily = rows.groupBy("sku_id", "supplier_id", "price_date").agg(
        F.avg(R.dbl(F.col("purchase_price"))).alias("price"))
    w = Window.partitionBy("sku_id", "supplier_id").orderBy("price_date")
    nxt = F.lead("price_date").over(w)
    prev = F.lag("price").over(w)
    out = daily.withColumn("end_date", F.date_sub(nxt, 1)).withColumn("_prev", prev)
    return out.select("sku_id", "supplier_id", "price_date", "price", "end_date",
                      F.col("end_date").isNull().alias("is_current"),
                      F.when(F.col("_prev") != 0, F.round((F.col("price") - F.col("_prev")) / F.col("_prev") * 100, 2))
                      .alias("change_rate"))


def default_sku_fill(product: DataFrame, sku: DataFrame) -> DataFrame:
    """One new default SKU for every active raw material without one."""
    materials = product.where((F.col("product_type") == "raw_material") & F.coalesce("is_active", F.lit(False)))
    with_default = sku.where(F.coalesce("is_default", F.lit(False))).select("product_id").distinct()
    missing = materials.join(with_default, "product_id", "left_anti")
    code = F.concat(F.col("product_code"), F.lit("-SKU-01"))
    new = missing.select("product_id", code.alias("sku_code"),
                         F.concat(F.trim("product_name"), F.lit(" default")).alias("sku_name"))
    new = new.join(sku.select("sku_code").distinct(), "sku_code", "left_anti")
    return new.select("product_id", "sku_code", "sku_name", F.lit(True).alias("is_default"),
                      F.lit(True).alias("is_active"),
                      F.lit(None).cast("decimal(10,3)").alias("base_unit_quantity"))


def assign_sku_codes(variants: DataFrame, sku: DataFrame, product: DataFrame, order: str = "sku_name") -> DataFrame:
    """Codes for new SKU variants of a product: the product code, '-SKU-' and
    the product's existing SKU count plus the variant's position (by
    ``order``), zero-padded to two digits.  Set-based, so variants assigned
    together never collide."""
    existing = sku.groupBy("product_id").agg(F.count(F.lit(1)).alias("_existing"))
    position = F.row_number().over(Window.partitionBy("product_id").orderBy(F.col(order).asc_nulls_last()))
    rows = (variants.join(product.select("product_id", "product_code"), "product_id")
            .join(existing, "product_id", "left").withColumn("_pos", position))
    seq = F.coalesce(F.col("_existing"), F.lit(0)) + F.col("_pos")
    return rows.withColumn("sku_code", F.concat(F.col("product_code"), F.lit("-SKU-"),
                                                F.format_string("%02d", seq))).drop("_existing", "_pos")


def price_change_rate_history(approved: DataFrame) -> DataFrame:
    """Price versions per product and supplier (slowly changing history).

    The day's price of a product from a supplier is the mean approved
    base-unit price over stores and packs, rounded to 6 digits.  A version
    starts on a day whose price differs from the previous priced day and
    ends the day before the next version starts; the open version is the
    current one.  The change rate compares a version with the one before.
    Windows run over one (product, supplier) after the daily
    pre-aggregation, so they hold at most one row per day of history."""
    daily = (approved.where(F.col("base_unit_price").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("product_id", "supplier_id", "price_date")
             .agg(F.round(F.avg("base_unit_price"), 6).alias("price"),
                  F.count(F.lit(1)).cast("bigint").alias("observations")))
    w = Window.partitionBy("product_id", "supplier_id").orderBy("price_date")
    starts = daily.withColumn("_prev", F.lag("price").over(w)).where(
        F.col("_prev").isNull() | (F.col("price") != F.col("_prev")))
    nxt = F.lead("price_date").over(w)
    versions = starts.select(
        "product_id", "supplier_id", F.col("price_date").alias("start_date"), "price",
        F.col("_prev").alias("previous_price"), F.date_sub(nxt, 1).alias("end_date"))
    return versions.select(
        "product_id", "supplier_id", "start_date", "end_date", "price", "previous_price",
        F.when(F.col("previous_price") > 0,
               F.round((F.col("price") - F.col("previous_price")) / F.col("previous_price") * 100, 2))
        .alias("change_rate"),
        F.col("end_date").isNull().alias("is_current"))


def default_sku_coverage(product: DataFrame, sku: DataFrame) -> DataFrame:
    materials = product.where((F.col("product_type") == "raw_material") & F.coalesce("is_active", F.lit(False))) \
        .select("product_id")
    active = sku.where(F.coalesce("is_active", F.lit(False)))
    per = active.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.coalesce("is_default", F.lit(False)).cast("int")).alias("d"))
    joined = materials.join(per, "product_id", "left")
    agg = joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("materials"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("sku_count"),
        F.count("n").cast("bigint").alias("materials_with_sku"),
        F.count_if(F.col("d") == 1).cast("bigint").alias("materials_with_default"))
    return agg.withColumn("coverage_rate", R.pct(F.col("materials_with_default"), F.col("materials")))


# --------------------------------------------------------------------------
# jobs over a data folder


def purchase_price_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the merged price table and returns it."""
    t = Tables(spark, root)
    merged = merge_prices(t.store_purchase_price).select(
        "store_id", "sku_id", "price_date", "price_id", "supplier_id", "purchase_price", "purchase_unit",
        "status", "recorded_at")
    path = new_output_path(spark, "store_purchase_price")
    merged.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def purchase_price_derive_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return PriceViews(t).derived(t.store_purchase_price).select(*DERIVED_COLUMNS)


def category_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    return PriceViews(Tables(spark, root)).limits()


def price_vs_standard_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_vs_standard(PriceViews(t).approved(), t.dim("store"))


def latest_price_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the latest-price table and returns it."""
    t = Tables(spark, root)
    path = new_output_path(spark, "latest_price")
    latest_price(PriceViews(t).latest()).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def price_vs_stores_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_vs_stores(PriceViews(t).latest(), t.dim("store"))


def price_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_matrix(PriceViews(t).latest(require_base_price=True), t.dim("product_sku"))


def price_change_rate_history_job(spark: SparkSession, root: str) -> DataFrame:
    return price_change_rate_history(PriceViews(Tables(spark, root)).approved())


def price_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return price_anomalies(PriceViews(Tables(spark, root)).approved())


def price_history_change_job(spark: SparkSession, root: str) -> DataFrame:
    return price_history_change(PriceViews(Tables(spark, root)).approved())


def store_price_health_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return store_price_health(PriceViews(t).approved(), t.dim("store"))


def category_price_overview_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_price_overview(PriceViews(t).approved(), t.dim("product"), t.dim("price_threshold"))


def price_compare_one_day_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_compare_one_day(PriceViews(t).merged(), t.dim("product_sku"), t.dim("store"), 3)


def supplier_price_history_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_price_history(merge_prices(Tables(spark, root).store_purchase_price))


# Ids of default SKUs that this library adds: one per product, far from those that the source gives out.
ADDED_SKU_IDS = 10 ** 12


def add_default_skus(product: DataFrame, sku: DataFrame) -> DataFrame:
    """Default SKUs for materials without one, as rows of the SKU table."""
    return default_sku_fill(product, sku).select(
        (F.lit(ADDED_SKU_IDS) + F.col("product_id")).cast("bigint").alias("sku_id"), "product_id", "sku_code", "sku_name",
        F.lit("default").alias("package_spec"), "base_unit_quantity", F.lit("").alias("brand_name"),
        "is_default", "is_active", F.lit(None).cast("decimal(10,4)").alias("reference_price")).select(*sku.columns)


def default_sku_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """Appends the missing default SKUs to a lasting table beside the given SKU table.

    Both together are the SKUs in use, so a later run sees what the source has
    changed since.  Returns the added SKUs that are still needed."""
    t = Tables(spark, root)
    path = table_path(spark, "added_sku", root)
    added = spark.read.schema(t.product_sku.schema).parquet(path) if exists(spark, path) else t.product_sku.limit(0)
    stage(add_default_skus(t.dim("product"), t.product_sku.unionByName(added)), "new_default_skus").write.mode("append").parquet(path)
    own = t.product_sku.where("is_default").select("product_id")
    return spark.read.parquet(path).join(own, "product_id", "left_anti").select(
        "product_id", "sku_code", "sku_name", "is_default", "is_active", "base_unit_quantity")


def default_sku_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return default_sku_coverage(t.product, t.product_sku)


# --------------------------------------------------------------------------
# reference SQL (DuckDB) used by the tests

PRICE_CTES = """
limits AS (
    SELECT c.category_id,
           COALESCE(o.warning_upper_rate, d.warning_upper_rate) AS warning_upper_rate,
           COALESCE(o.critical_upper_rate, d.critical_upper_rate) AS critical_upper_rate,
           COALESCE(o.warning_lower_rate, d.warning_lower_rate) AS warning_lower_rate,
           COALESCE(o.critical_lower_rate, d.critical_lower_rate) AS critical_lower_rate,
           CASE WHEN o.category_id IS NOT NULL THEN 'category' WHEN d.threshold_id IS NOT NULL THEN 'default'
                ELSE 'missing' END AS source
    FROM (SELECT DISTINCT category_id FROM product) c
    LEFT JOIN (SELECT * FROM price_threshold WHERE is_active AND category_id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY threshold_id) = 1) o
           ON o.category_id = c.category_id
    LEFT JOIN (SELECT * FROM price_threshold WHERE is_active AND category_id IS NULL
               ORDER BY threshold_id LIMIT 1) d ON true
),
derive AS (
    SELECT sp.*, k.product_id, k.sku_code, p.category_id, p.category_name, p.current_cost AS standard_price,
           CAST(round(sp.purchase_price / CASE WHEN k.base_unit_quantity > 0 THEN k.base_unit_quantity
                       WHEN lower(trim(sp.purchase_unit)) = 'kg' AND p.base_unit = 'g' THEN 1000
                       WHEN lower(trim(sp.purchase_unit)) = 'jin' AND p.base_unit = 'g' THEN 500 END, 6) AS DOUBLE)
               AS base_unit_price,
           l.warning_upper_rate, l.critical_upper_rate, l.warning_lower_rate, l.critical_lower_rate
    FROM store_purchase_price sp
    LEFT JOIN product_sku k ON k.sku_id = sp.sku_id
    LEFT JOIN product p ON p.product_id = k.product_id
    LEFT JOIN limits l ON l.category_id = p.category_id
),
rated AS (
    SELECT *, base_unit_price - CAST(standard_price AS DOUBLE) AS price_variance,
           round((base_unit_price - CAST(standard_price AS DOUBLE)) / NULLIF(CAST(standard_price AS DOUBLE), 0)
                 * 100, 2) AS variance_rate
    FROM derive
),
priced AS (
    SELECT *, CASE WHEN variance_rate IS NULL THEN NULL
                   WHEN variance_rate >= critical_upper_rate THEN 'critical'
                   WHEN variance_rate >= warning_upper_rate THEN 'high'
                   WHEN variance_rate <= critical_lower_rate THEN 'critical_low'
                   WHEN variance_rate <= warning_lower_rate THEN 'low'
                   WHEN variance_rate >= 5 THEN 'medium' WHEN variance_rate <= -5 THEN 'medium_low'
                   ELSE 'normal' END AS variance_level
    FROM rated
),
merged AS (
    SELECT * FROM priced
    QUALIFY row_number() OVER (PARTITION BY store_id, sku_id, price_date ORDER BY recorded_at DESC, price_id DESC) = 1
),
approved AS (SELECT * FROM merged WHERE lower(trim(status)) = 'approved'),
latest AS (
    SELECT * FROM approved
    QUALIFY row_number() OVER (PARTITION BY store_id, sku_id ORDER BY price_date DESC) = 1
)
"""

CATEGORY_THRESHOLD_SQL = "WITH " + PRICE_CTES + " SELECT * FROM limits"

PURCHASE_PRICE_DERIVE_SQL = "WITH " + PRICE_CTES + """
SELECT price_id, store_id, sku_id, product_id, price_date, base_unit_price, standard_price, price_variance,
       variance_rate, variance_level
FROM priced
"""

LATEST_PRICE_SQL = "WITH " + PRICE_CTES + """
SELECT store_id, sku_id, price_date, price_id, purchase_price, base_unit_price, variance_rate, variance_level
FROM latest
"""

PRICE_VS_STORES_SQL = "WITH " + PRICE_CTES + """,
rows AS (SELECT l.store_id, l.sku_id, l.base_unit_price FROM latest l JOIN store s ON s.store_id = l.store_id
         WHERE s.brand_id IS NOT NULL),
stats AS (
    SELECT sku_id, count(DISTINCT store_id) AS store_count, avg(base_unit_price) AS avg_price,
           min(base_unit_price) AS min_price, max(base_unit_price) AS max_price,
           stddev_samp(base_unit_price) AS stddev_price
    FROM rows WHERE base_unit_price > 0 GROUP BY 1
)
SELECT r.store_id, r.sku_id, r.base_unit_price, s.store_count, s.avg_price, s.min_price, s.max_price,
       s.stddev_price,
       CASE WHEN s.avg_price > 0 THEN round((s.max_price - s.min_price) / s.avg_price * 100, 2)
            WHEN s.avg_price IS NOT NULL THEN 0 END AS dispersion_rate,
       CASE WHEN r.base_unit_price = s.min_price THEN 'lowest' WHEN r.base_unit_price = s.max_price THEN 'highest'
            WHEN r.base_unit_price < s.avg_price THEN 'below_average'
            WHEN r.base_unit_price > s.avg_price THEN 'above_average' ELSE 'near_average' END AS position,
       CASE WHEN s.avg_price > 0 THEN round((r.base_unit_price - s.avg_price) / s.avg_price * 100, 2) END
           AS diff_from_avg_rate
FROM rows r LEFT JOIN stats s ON s.sku_id = r.sku_id
"""

PRICE_HISTORY_CHANGE_SQL = "WITH " + PRICE_CTES + """,
h AS (
    SELECT store_id, sku_id, price_date, base_unit_price,
           lag(base_unit_price) OVER (PARTITION BY store_id, sku_id ORDER BY price_date) AS previous_price
    FROM approved
)
SELECT *, CASE WHEN previous_price > 0
               THEN round((base_unit_price - previous_price) / previous_price * 100, 2) END AS change_rate
FROM h
"""

STORE_PRICE_HEALTH_SQL = "WITH " + PRICE_CTES + """,
a AS (
    SELECT store_id, count(*) AS total_prices,
           count(*) FILTER (WHERE variance_level = 'critical') AS critical_count,
           count(*) FILTER (WHERE variance_level = 'high') AS high_count,
           count(*) FILTER (WHERE variance_level = 'medium') AS medium_count,
           count(*) FILTER (WHERE variance_level = 'normal') AS normal_count,
           count(*) FILTER (WHERE variance_level IN ('low', 'medium_low')) AS low_count,
           count(*) FILTER (WHERE variance_level = 'critical_low') AS critical_low_count,
           round(avg(variance_rate), 2) AS avg_variance_rate, max(price_date) AS latest_price_date
    FROM approved GROUP BY 1
)
SELECT s.store_id, a.total_prices, a.critical_count, a.high_count, a.medium_count, a.normal_count, a.low_count,
       a.critical_low_count,
       COALESCE(round(CAST(a.critical_count + a.high_count + a.critical_low_count AS DOUBLE)
                      / NULLIF(a.total_prices, 0) * 100, 2), 0) AS anomaly_rate,
       a.avg_variance_rate, a.latest_price_date,
       CASE WHEN a.total_prices IS NOT NULL THEN greatest(0, 100 - 20 * a.critical_count - 10 * a.high_count
                                                           - 15 * a.critical_low_count - 5 * a.low_count) END
           AS health_score
FROM store s LEFT JOIN a ON a.store_id = s.store_id
WHERE s.is_active AND s.brand_id IS NOT NULL
"""


def ingredient_current_price(approved: DataFrame, product: DataFrame, as_of: str) -> DataFrame:
    """Newest approved price of every product on a date over all stores and
    suppliers, per base unit and per unit that is usable after yield."""
    rows = approved.where((F.col("price_date") <= F.lit(as_of).cast("date")) & (F.col("base_unit_price") > 0))
    rows = rows.select("product_id", "price_id", "store_id", "supplier_id", "price_date", "recorded_at", F.col("base_unit_price").alias("current_price"))
    newest = latest_by(rows, "product_id", ["price_date", "recorded_at", "price_id"]).drop("recorded_at")
    usable = F.when(F.col("std_yield_rate") != 0, F.col("std_yield_rate")).otherwise(1).cast("double")
    return (newest.join(product.select("product_id", "std_yield_rate"), "product_id")
            .withColumn("usable_price", F.col("current_price") / usable).drop("std_yield_rate"))


def ingredient_current_price_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingredient_current_price(PriceViews(t).approved(), t.dim("product"), "2025-12-31")


def sku_base_price(sku: DataFrame) -> DataFrame:
    """Reference price per base unit of every pack, and whether it is the cheapest active pack of its material."""
    price = F.round(F.col("reference_price") / F.when(F.col("base_unit_quantity") > 0, F.col("base_unit_quantity")), 6).cast("decimal(18,6)")
    active = F.when(F.col("is_active"), F.col("base_unit_price"))
    cheapest = active == F.min(active).over(Window.partitionBy("product_id"))
    return sku.withColumn("base_unit_price", price).select("sku_id", "product_id", "base_unit_price", F.coalesce(cheapest, F.lit(False)).alias("is_cheapest"))


def sku_base_price_job(spark: SparkSession, root: str) -> DataFrame:
    return sku_base_price(Tables(spark, root).product_sku)


def package_list_price(product: DataFrame, package_item: DataFrame) -> DataFrame:
    """Each set meal's price against the list prices of what it contains.

    Entries of the same product add up, and one without a quantity counts as a
    single piece.  ``unpriced_items`` tells how many entries have no list price
    and so are missing from ``list_total``."""
    content = package_item.join(product.select("product_id", F.col("selling_price").alias("list_price")), "product_id", "left")
    totals = content.groupBy(F.col("package_id").alias("product_id")).agg(
        F.count("*").alias("item_count"), F.count_if(F.col("list_price").isNull()).alias("unpriced_items"),
        F.sum(F.coalesce("quantity", F.lit(1)) * F.col("list_price")).cast("decimal(20,2)").alias("list_total"))
    packages = product.where(F.col("product_type") == "package").select("product_id", "product_name", F.col("selling_price").alias("package_price"))
    saving = F.col("list_total") - F.col("package_price")
    return packages.join(totals, "product_id", "left").select(
        "product_id", "product_name", "package_price", "list_total", saving.alias("saving"), R.pct(saving, F.col("list_total")).alias("saving_rate"),
        F.coalesce("item_count", F.lit(0)).alias("item_count"), F.coalesce("unpriced_items", F.lit(0)).alias("unpriced_items"))


def package_list_price_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return package_list_price(t.dim("product"), t.package_item)


# Price of each pack per base unit; the lowest of a material's active packs is the cheapest.
SKU_BASE_PRICE_SQL = """
WITH priced AS (SELECT *, CASE WHEN base_unit_quantity > 0 THEN round(reference_price / base_unit_quantity, 6) END AS price FROM product_sku)
SELECT sku_id, product_id, price AS base_unit_price,
       coalesce(is_active AND price = (SELECT min(o.price) FROM priced o WHERE o.product_id = p.product_id AND o.is_active), false) AS is_cheapest
FROM priced p
"""

PRICE_ANOMALIES_SQL = "WITH " + PRICE_CTES + """
SELECT store_id, sku_id, price_date, variance_rate, variance_level,
       CAST(CASE WHEN variance_level IN ('critical', 'critical_low') THEN 1 ELSE 2 END AS INTEGER) AS severity
FROM approved WHERE variance_level IN ('critical', 'high', 'critical_low', 'low')
ORDER BY severity, price_date DESC, store_id, sku_id
"""

DEFAULT_SKU_COVERAGE_SQL = """
WITH materials AS (SELECT product_id FROM product WHERE product_type = 'raw_material' AND is_active),
     per AS (SELECT product_id, count(*) AS n, bool_or(coalesce(is_default, false)) AS d
             FROM product_sku WHERE is_active GROUP BY product_id)
SELECT count(*) AS materials, coalesce(sum(per.n), 0) AS sku_count, count(per.n) AS materials_with_sku,
       count(*) FILTER (WHERE per.d) AS materials_with_default,
       round(100.0 * count(*) FILTER (WHERE per.d) / nullif(count(*), 0), 2) AS coverage_rate
FROM materials m LEFT JOIN per ON per.product_id = m.product_id
"""

SUPPLIER_PRICE_HISTORY_SQL = "WITH " + PRICE_CTES + """,
daily AS (
    SELECT sku_id, supplier_id, price_date, avg(CAST(purchase_price AS DOUBLE)) AS price
    FROM merged WHERE lower(trim(status)) = 'approved' AND supplier_id IS NOT NULL AND purchase_price IS NOT NULL
    GROUP BY ALL
)
SELECT sku_id, supplier_id, price_date, price,
       CAST(lead(price_date) OVER w - INTERVAL 1 DAY AS DATE) AS end_date,
       lead(price_date) OVER w IS NULL AS is_current,
       round((price - lag(price) OVER w) / NULLIF(lag(price) OVER w, 0) * 100, 2) AS change_rate
FROM daily WINDOW w AS (PARTITION BY sku_id, supplier_id ORDER BY price_date)
"""

CATEGORY_PRICE_OVERVIEW_SQL = "WITH " + PRICE_CTES + """,
agg AS (
    SELECT category_id, count(DISTINCT sku_id) AS sku_count, count(*) AS price_count,
           count(*) FILTER (WHERE variance_level IN ('critical', 'high', 'critical_low')) AS anomaly_count,
           avg(variance_rate) AS a, avg(abs(variance_rate)) AS aa
    FROM approved WHERE category_id IS NOT NULL GROUP BY category_id
),
own AS (
    SELECT * FROM price_threshold WHERE is_active AND category_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY threshold_id) = 1
)
SELECT c.category_id, COALESCE(agg.sku_count, 0) AS sku_count, COALESCE(agg.price_count, 0) AS price_count,
       COALESCE(agg.anomaly_count, 0) AS anomaly_count,
       COALESCE(round(100.0 * agg.anomaly_count / NULLIF(agg.price_count, 0), 2), 0.0) AS anomaly_rate,
       COALESCE(round(agg.a, 2), 0.0) AS avg_variance_rate, COALESCE(round(agg.aa, 2), 0.0) AS avg_abs_variance_rate,
       own.warning_upper_rate, own.critical_upper_rate, own.warning_lower_rate, own.critical_lower_rate
FROM (SELECT DISTINCT category_id FROM product) c
LEFT JOIN agg ON agg.category_id = c.category_id LEFT JOIN own ON own.category_id = c.category_id
"""

PRICE_VS_STANDARD_SQL = "WITH " + PRICE_CTES + """
SELECT a.store_id, a.sku_id, a.price_date, s.store_code, a.sku_code, a.product_id, a.category_name, a.purchase_price,
       a.base_unit_price, a.standard_price, a.price_variance, a.variance_rate, a.variance_level
FROM approved a JOIN store s ON s.store_id = a.store_id
WHERE a.sku_code IS NOT NULL
ORDER BY s.store_code, a.sku_code, a.price_date DESC
"""

DEFAULT_SKU_FILL_SQL = """
SELECT p.product_id, p.product_code || '-SKU-01' AS sku_code, trim(p.product_name) || ' default' AS sku_name,
       true AS is_default, true AS is_active, CAST(NULL AS DECIMAL(10,3)) AS base_unit_quantity
FROM product p
WHERE p.product_type = 'raw_material' AND p.is_active
  AND NOT EXISTS (SELECT 1 FROM product_sku k WHERE k.product_id = p.product_id AND k.is_default)
  AND NOT EXISTS (SELECT 1 FROM product_sku k WHERE k.sku_code = p.product_code || '-SKU-01')
"""

PRICE_MATRIX_SQL = "WITH " + PRICE_CTES + """,
lat AS (
    SELECT * FROM approved WHERE base_unit_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, sku_id ORDER BY price_date DESC) = 1
)
SELECT l.sku_id,
       max(CASE WHEN l.store_id = 1 THEN l.base_unit_price END) AS store_1_price,
       max(CASE WHEN l.store_id = 2 THEN l.base_unit_price END) AS store_2_price,
       max(CASE WHEN l.store_id = 3 THEN l.base_unit_price END) AS store_3_price,
       count(DISTINCT l.store_id) AS store_count, min(l.base_unit_price) AS min_price, max(l.base_unit_price) AS max_price,
       avg(l.base_unit_price) AS avg_price,
       CASE WHEN avg(l.base_unit_price) > 0
            THEN (max(l.base_unit_price) - min(l.base_unit_price)) / avg(l.base_unit_price) * 100 ELSE 0 END
           AS dispersion_rate,
       max(l.price_date) AS latest_price_date
FROM lat l JOIN product_sku k ON k.sku_id = l.sku_id AND k.is_active
GROUP BY l.sku_id
"""

# One row per (store, SKU, date): latest recorded, then highest price id.
PURCHASE_PRICE_MERGE_SQL = """
SELECT store_id, sku_id, price_date, price_id, supplier_id, purchase_price, purchase_unit, status, recorded_at
FROM store_purchase_price
QUALIFY row_number() OVER (PARTITION BY store_id, sku_id, price_date ORDER BY recorded_at DESC, price_id DESC) = 1
"""

PRICE_COMPARE_ONE_DAY_SQL = "WITH " + PRICE_CTES + """,
sku AS (SELECT min(sku_id) AS sku_id FROM product_sku WHERE product_id = 3 AND is_default),
day AS (SELECT max(price_date) AS price_date FROM merged WHERE sku_id = (SELECT sku_id FROM sku))
SELECT m.store_id, s.store_code, m.purchase_price, m.base_unit_price, m.variance_rate, m.status
FROM merged m JOIN store s ON s.store_id = m.store_id
WHERE m.sku_id = (SELECT sku_id FROM sku) AND m.price_date = (SELECT price_date FROM day)
ORDER BY m.base_unit_price NULLS LAST, m.store_id
"""

# Anomalous prices by price id, whatever their status (the alert stream's final table).
STREAM_PRICE_ALERTS_SQL = "WITH " + PRICE_CTES + """
SELECT DISTINCT price_id, store_id, sku_id, variance_rate, variance_level,
       CAST(CASE WHEN variance_level IN ('critical', 'critical_low') THEN 1 ELSE 2 END AS INTEGER) AS severity
FROM priced WHERE variance_level IN ('critical', 'high', 'critical_low', 'low')
"""

PRICE_CHANGE_RATE_HISTORY_SQL = "WITH " + PRICE_CTES + """,
daily AS (
    SELECT product_id, supplier_id, price_date, round(avg(base_unit_price), 6) AS price FROM approved
    WHERE base_unit_price IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id, supplier_id ORDER BY price_date) AS previous_price FROM daily
),
starts AS (SELECT * FROM marked WHERE previous_price IS NULL OR price <> previous_price)
SELECT product_id, supplier_id, price_date AS start_date,
       CAST(lead(price_date) OVER w - INTERVAL 1 DAY AS DATE) AS end_date, price, previous_price,
       CASE WHEN previous_price > 0 THEN round((price - previous_price) / previous_price * 100, 2) END AS change_rate,
       lead(price_date) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY product_id, supplier_id ORDER BY price_date)
"""
