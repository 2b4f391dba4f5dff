"""Names, units, catalogue views, platform parsing and promotion scoring."""

from __future__ import annotations

from pyspark.sql import functions as F

from mensa.functions.rules import normalize_name
from mensa.plans import catalog, platform, promotions
from mensa.sources.tables import Tables
from tests.conftest import assert_same, duck


def test_name_form_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    names = t.product.select("product_name").unionByName(t.sales_detail.select("product_name")).distinct()
    once = names.select(normalize_name(F.col("product_name")).alias("n"))
    assert once.where(normalize_name(F.col("n")) != F.col("n")).count() == 0


def test_name_form_examples(spark):
    rows = spark.createDataFrame([("  雞肉麵（大份） ",), (None,), ("魚湯飯",)], "n string")
    got = [r.c for r in rows.select(normalize_name(F.col("n")).alias("c")).collect()]
    assert got == ["鸡肉面(大份)", "", "鱼汤饭"]


def test_resolve_names_tiers(spark, sf001):
    out = catalog.resolve_product_names_job(spark, sf001)
    tiers = {r.tier for r in out.select("tier").distinct().collect()}
    assert tiers <= {"exact", "normalised", "none"}
    assert out.where((F.col("tier") == "none") & F.col("product_id").isNotNull()).count() == 0


def test_convert_units_one_hop(spark):
    lines = spark.createDataFrame(
        [(1, 1, 10, "kg", 2.0), (1, 2, 10, "g", 5.0), (1, 3, 11, "jin", 2.0), (1, 4, 12, "kg", 1.0),
         (1, 5, 10, "piece", 3.0)],
        "recipe_id long, line_no int, ingredient_id long, unit_code string, quantity double"
    ).withColumn("quantity", F.col("quantity").cast("decimal(10,3)"))
    product = spark.createDataFrame([(10, "g"), (11, "g"), (12, "ml")], "product_id long, base_unit string")
    converted, rejects = catalog.convert_units(lines, product)
    got = {r.line_no: float(r.base_quantity) for r in converted.collect()}
    assert got == {1: 2000.0, 2: 5.0, 3: 1000.0}
    assert {r.line_no for r in rejects.collect()} == {4, 5}


def test_platform_text_parsing(spark):
    rows = spark.createDataFrame([("12.5%", "1,234", "1,234.50"), ("0.125", "x", None), ("-", None, "")],
                                 "r string, c string, a string")
    got = rows.select(platform.rate_value(F.col("r")).alias("r"), platform.count_value(F.col("c")).alias("c"),
                      platform.amount_value(F.col("a")).alias("a")).collect()
    assert [(g.r, g.c, float(g.a)) for g in got] == [(0.125, 1234, 1234.5), (0.125, 0, 0.0), (None, 0, 0.0)]


def test_platform_load_keeps_last_export(spark, sf001):
    t = Tables(spark, sf001)
    metrics = platform._metrics(t)
    assert metrics.count() == metrics.select("report_date", "store_id", "platform_id").distinct().count()
    report = {r.outcome: r.row_count for r in platform.load_report(
        platform.classify_rows(t.platform_daily_export, t.store)).collect()}
    assert sum(report.values()) == t.platform_daily_export.count()


def test_promotion_worked_example(spark):
    # price 88, discount 20 %, cost 30 -> 70.40, 42.61, 57.39, erosion 8.52, break-even 25, approve
    product = spark.createDataFrame([(1, "finished", True, 88.0)],
                                    "product_id long, product_type string, is_active boolean, selling_price double")
    product = product.withColumn("selling_price", F.col("selling_price").cast("decimal(10,2)"))
    cost = spark.createDataFrame([(1, 30.0)], "product_id long, unit_cost double")
    r = promotions.promotion_scoring(product, cost, (20,)).collect()[0]
    assert (r.discounted_price, r.projected_cost_rate, r.projected_margin, r.margin_erosion,
            r.break_even_quantity, r.decision) == (70.4, 42.61, 57.39, 8.52, 25, "approve")
    none = promotions.promotion_scoring(product, cost.withColumn("unit_cost", F.lit(0.0)), (20,)).collect()[0]
    assert none.decision == "no_cost" and none.discounted_price is None


def test_gross_requirements_matches_sql(spark, sf001):
    expected = duck(sf001).execute(catalog.GROSS_REQUIREMENTS_SQL).df()
    assert_same(catalog.gross_requirements_job(spark, sf001), expected, ["ingredient_id"])


def test_ingredient_link_rate_matches_sql(spark, sf001):
    expected = duck(sf001).execute(catalog.INGREDIENT_LINK_RATE_SQL).df()
    assert_same(catalog.ingredient_link_rate_job(spark, sf001), expected, ["total_lines"])


def test_missing_quantities_matches_sql(spark, sf001):
    expected = duck(sf001).execute(catalog.MISSING_QUANTITIES_SQL).df()
    got = catalog.missing_quantities_job(spark, sf001)
    assert_same(got, expected, ["recipe_id", "line_no"])
    order = [(r.recipe_code, r.line_no) for r in got.collect()]
    assert order == sorted(order)


def test_broadcast_needs_rows_and_bytes_within_limits(spark, sf001):
    from mensa.sources import tables
    t = Tables(spark, sf001)
    small = t.dim("store")
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    spark.conf.set(tables.BROADCAST_BYTES_CONF, "1")
    try:
        wide = Tables(spark, sf001).dim("store")
        assert "broadcast" not in wide._jdf.queryExecution().analyzed().toString().lower()
    finally:
        spark.conf.unset(tables.BROADCAST_BYTES_CONF)
    assert tables.estimated_bytes(t.store, 10) == 10 * t.store._jdf.schema().defaultSize()
