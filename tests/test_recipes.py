"""Recipe costing and explosion against a path-by-path recursive SQL oracle."""

from __future__ import annotations

from pyspark.sql import functions as F

from mensa.plans import recipes
from mensa.sources.tables import Tables
from tests.conftest import assert_same, duck


def test_explode_bom_matches_path_recursion(spark, sf001):
    got = recipes.explode_bom_job(spark, sf001)
    expected = duck(sf001).execute(recipes.EXPLODE_BOM_SQL).df()
    assert_same(got, expected, ["root_product_id", "level", "ingredient_id"])


def test_unit_cost_matches_path_recursion(spark, sf001):
    got = recipes.product_unit_cost_job(spark, sf001)
    expected = duck(sf001).execute(recipes.PRODUCT_UNIT_COST_SQL).df()
    assert_same(got, expected, ["product_id"])


def test_explode_bom_odd_tables(spark, tiny):
    odd = tiny.replace("sf0.001", "odd")
    got = recipes.explode_bom_job(spark, odd)
    expected = duck(odd).execute(recipes.EXPLODE_BOM_SQL).df()
    assert_same(got, expected, ["root_product_id", "level", "ingredient_id"])


def test_line_and_recipe_costs(spark, sf001):
    con = duck(sf001)
    assert_same(recipes.recipe_item_cost_job(spark, sf001), con.execute(recipes.RECIPE_ITEM_COST_SQL).df(),
                ["recipe_id", "line_no"])
    assert_same(recipes.recipe_standard_cost_job(spark, sf001),
                con.execute(recipes.RECIPE_STANDARD_COST_SQL).df(), ["recipe_id"])
    assert_same(recipes.recipe_completeness_job(spark, sf001),
                con.execute(recipes.RECIPE_COMPLETENESS_SQL).df(), ["recipe_id"])
    assert_same(recipes.current_recipe_version(Tables(spark, sf001).recipe_line),
                con.execute(recipes.CURRENT_RECIPE_VERSION_SQL).df(), ["recipe_id"])


def test_yield_adjusted_line_cost(spark):
    # 250 g at 0.104 per g with a 90 % usage yield costs 28.888889
    rl = spark.createDataFrame(
        [(1, "R1", 10, "v1", None, True, "approved", 1.0, 1, 20, "raw_material", 250.0, "g", 0.104, 0.9, 0.0, True)],
        "recipe_id long, recipe_code string, product_id long, version string, brand_id long, is_current boolean, "
        "status string, yield_quantity double, line_no int, ingredient_id long, ingredient_type string, "
        "quantity double, unit_code string, unit_price double, usage_yield_rate double, waste_rate double, "
        "is_main_ingredient boolean")
    rl = rl.select(*[F.col(c).cast("decimal(10,3)") if c == "quantity" else
                     F.col(c).cast("decimal(18,6)") if c == "unit_price" else
                     F.col(c).cast("decimal(5,4)") if c in ("usage_yield_rate", "waste_rate") else
                     F.col(c).cast("decimal(10,2)") if c == "yield_quantity" else F.col(c) for c in rl.columns],
                   F.lit("2024-01-01").cast("date").alias("effective_date"))
    product = spark.createDataFrame([(20, "raw_material", None), (10, "finished", None)],
                                    "product_id long, product_type string, current_cost decimal(10,4)")
    cost = recipes.recipe_item_cost(rl, product).collect()[0]
    assert round(cost.line_cost, 4) == 28.8889
    unit = {r.product_id: r.unit_cost for r in recipes.product_unit_cost(rl, product).collect()}
    assert round(unit[10], 4) == 28.8889 and unit[20] == 0.0


def test_cost_is_linear_in_quantity(spark, sf001):
    bom = recipes.explode_bom_job(spark, sf001)
    unit = recipes.product_unit_cost_job(spark, sf001)
    per_root = bom.groupBy("root_product_id").agg(F.sum("total_cost").alias("c"))
    joined = unit.join(per_root, unit.product_id == per_root.root_product_id)
    assert joined.where(F.abs(F.col("c") - F.col("unit_cost")) > 1e-9).count() == 0


def test_cycle_report_finds_mutual_recipes(spark):
    rl = spark.createDataFrame(
        [(1, 100, True, "approved", 1, 200), (2, 200, True, "approved", 1, 100), (3, 300, True, "approved", 1, 300),
         (4, 400, True, "approved", 1, 100), (5, 500, True, "draft", 1, 500)],
        "recipe_id long, product_id long, is_current boolean, status string, line_no int, ingredient_id long")
    for c, t in (("recipe_code", "string"), ("version", "string"), ("brand_id", "long"),
                 ("effective_date", "date"), ("yield_quantity", "decimal(10,2)")):
        rl = rl.withColumn(c, F.lit(None).cast(t))
    got = {r.product_id: r.cycle_length for r in recipes.bom_cycles(rl).collect()}
    assert got == {100: 2, 200: 2, 300: 1}
