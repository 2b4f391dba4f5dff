"""Jobs that watch stock, prices and data, on rows worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from mensa.functions.rules import line_cost, normalize_name
from mensa.plans import catalog, inventory, platform, prices, promotions, quality, recipes
from mensa.session import exists, new_output_path, remove_own_folder, table_path


D = datetime.datetime


def test_traditional_characters_are_simplified(spark):
    pairs = ["麵面", "雞鸡", "魚鱼", "湯汤", "飯饭", "蝦虾", "腸肠", "鴨鸭", "鍋锅", "餅饼"]
    rows = spark.createDataFrame([(p[0], p[1]) for p in pairs], "before string, after string")
    assert rows.where(normalize_name(F.col("before")) != F.col("after")).count() == 0


def test_line_cost_rounds_once(spark):
    row = spark.sql("SELECT CAST(1 AS DECIMAL(10,2)) AS q, 1.0049996D AS c").select(line_cost(F.col("q"), F.col("c"))).first()
    assert row[0] == Decimal("1.00")


def test_promotion_at_cost_has_no_break_even(spark):
    product = spark.createDataFrame([(1, "finished", True, Decimal("3.00"))], "product_id long, product_type string, is_active boolean, selling_price decimal(10,2)")
    cost = spark.createDataFrame([(1, 2.85)], "product_id long, unit_cost double")
    got = {r.discount_rate: r.break_even_quantity for r in promotions.promotion_scoring(product, cost).collect()}
    assert got[5] is None and got[10] == -6666


def test_spec_with_weight_keeps_its_unit(spark):
    specs = ["500g/袋", "250ml*12瓶", "10个/盒", "散装", None]
    rows = spark.createDataFrame([(i, s, 1.0, 1.0, "b", "o") for i, s in enumerate(specs)],
                                 "i int, spec string, base_qty double, base_price double, brand string, origin string")
    got = {r.i: r.base_unit for r in catalog.conform_raw_materials(rows).collect()}
    assert [got[i] for i in range(5)] == ["g", "ml", "piece", "g", "g"]


def test_stock_alerts(spark):
    moves = [(1, "purchase", D(2025, 1, 1), 28), (1, "consume", D(2025, 12, 4), -28), (2, "purchase", D(2025, 1, 1), 42), (2, "consume", D(2025, 12, 31), -28),
             (3, "purchase", D(2025, 1, 1), 85), (3, "consume", D(2025, 12, 20), -28), (4, "purchase", D(2025, 1, 1), 84), (4, "consume", D(2025, 12, 20), -28),
             (5, "waste", D(2025, 12, 20), -1), (6, "purchase", D(2025, 12, 3), 9), (6, "purchase", D(2026, 1, 1), 9)]
    frame = spark.createDataFrame([(1, *m[:3], Decimal(m[3])) for m in moves],
                                  "warehouse_id long, product_id long, transaction_type string, transaction_time timestamp_ntz, quantity decimal(12,3)")
    got = {r.product_id: (r.alert, int(r.recent_use)) for r in inventory.stock_alerts(frame, "2025-12-31").collect()}
    assert got == {1: ("below_minimum", 28), 2: ("reorder", 28), 3: ("above_maximum", 28), 5: ("below_minimum", 0)}


def test_ingredient_current_price(spark):
    day = datetime.date
    rows = [(1, 1, 5, 9, day(2025, 12, 1), D(2025, 12, 9), 2.0), (1, 2, 6, 9, day(2025, 12, 5), D(2025, 12, 6), 3.0), (1, 3, 7, 9, day(2025, 12, 5), D(2025, 12, 5), 8.0),
            (1, 4, 6, 9, day(2026, 1, 5), D(2026, 1, 5), 9.0), (2, 5, 6, 8, day(2025, 1, 5), D(2025, 1, 5), 4.0), (3, 6, 6, 7, day(2025, 12, 5), D(2025, 12, 5), None),
            (4, 7, 6, 7, day(2025, 12, 5), D(2025, 12, 5), 1.0)]
    frame = spark.createDataFrame(rows, "product_id long, price_id long, store_id long, supplier_id long, price_date date, recorded_at timestamp_ntz, base_unit_price double")
    product = spark.createDataFrame([(1, Decimal("0.5")), (2, None), (3, None)], "product_id long, std_yield_rate decimal(5,4)")
    got = {r.product_id: (r.price_id, r.current_price, r.usable_price) for r in prices.ingredient_current_price(frame, product, "2025-12-31").collect()}
    assert got == {1: (2, 3.0, 6.0), 2: (5, 4.0, 4.0)}


def menu(spark, lines):
    """Recipe lines given as (recipe, product, brand, current, line, ingredient, quantity, price)."""
    rows = [(r, f"R{r}", p, "1", b, datetime.date(2025, 1, r), c, "approved", Decimal(2), n, i, None if q is None else Decimal(q), None if x is None else Decimal(x), Decimal("0.5"), None, False)
            for r, p, b, c, n, i, q, x in lines]
    return spark.createDataFrame(rows, "recipe_id long, recipe_code string, product_id long, version string, brand_id long, effective_date date, is_current boolean, status string, "
                                 "yield_quantity decimal(10,2), line_no int, ingredient_id long, quantity decimal(10,3), unit_price decimal(18,6), usage_yield_rate decimal(5,4), "
                                 "waste_rate decimal(5,4), is_main_ingredient boolean")


def goods(spark):
    rows = [(1, "finished", None), (2, "semi_finished", None), (3, "raw_material", 7), (4, "raw_material", 8), (5, "finished", 7)]
    return spark.createDataFrame([(*r, Decimal(1), Decimal("0.9"), True, True) for r in rows],
                                 "product_id long, product_type string, brand_id long, current_cost decimal(10,4), std_yield_rate decimal(5,4), is_active boolean, is_saleable boolean")


def test_brand_unit_cost_prefers_own_recipes_at_every_level(spark):
    cards = menu(spark, [(1, 1, None, True, 1, 2, "4", None), (2, 2, None, True, 1, 3, "1", "1"), (3, 2, 8, True, 1, 4, "1", "3"), (4, 1, 9, True, 1, 3, "9", "9")])
    got = {(r.product_id, r.brand_id): (r.unit_cost, r.recipe_source) for r in recipes.brand_unit_cost(cards, goods(spark)).collect()}
    # 4 units of a batch of 2 whose line costs price / 0.5.
    assert got == {(1, 7): (4.0, "general"), (1, 8): (12.0, "general"), (2, 7): (2.0, "general"), (2, 8): (6.0, "brand"),
                   (3, 7): (0.0, "none"), (4, 8): (0.0, "none"), (5, 7): (0.0, "none")}


def test_semi_finished_allocation(spark):
    cards = menu(spark, [(1, 1, None, True, 1, 2, "4", None), (2, 2, None, True, 1, 3, "1", "1"), (2, 2, None, True, 2, 4, "1", "3"), (3, 2, None, True, 1, 4, "1", "100")])
    got = {(r.recipe_id, r.line_no, r.material_id): (r.base_cost, r.cost_share, r.allocated_cost) for r in recipes.semi_finished_allocation(cards, goods(spark)).collect()}
    # A batch costs 1 / 0.5 + 3 / 0.5 = 8; the dish takes 4 of 2 units at a yield of 0.5.
    assert got == {(1, 1, 3): (32.0, 0.25, 8.0), (1, 1, 4): (32.0, 0.75, 24.0)}


def test_yields_are_refreshed_once(spark):
    cards, product = menu(spark, [(1, 1, None, True, 1, 3, "4", "1"), (2, 2, None, False, 1, 4, "1", "1")]), goods(spark)
    changes = recipes.yield_changes(product, cards)
    assert [(r.product_id, float(r.old_yield_rate), float(r.new_yield_rate)) for r in changes.collect()] == [(3, 0.9, 0.5)]
    assert recipes.yield_changes(recipes.with_new_yields(product, changes), cards).isEmpty()


def test_issue_report(spark):
    cards = menu(spark, [(1, 1, None, False, None, None, None, None), (2, 1, None, True, 1, 3, "1", "1"), (3, 2, 7, False, 1, 3, "1", "1"), (3, 2, 7, False, 2, 4, "1", "1"),
                         (4, 2, 7, True, 1, 3, "0", "1"), (5, 2, 8, True, 1, 3, "1", "1")])
    got = {tuple(r) for r in quality.issue_report(cards, goods(spark)).collect()}
    assert got == {(1, None, "unknown_source", "critical", 1), (2, 7, "fewer_ingredients", "warning", 1), (2, 7, "missing_quantity", "warning", 1), (5, None, "no_card", "info", 1)}


def test_package_list_price(spark):
    product = spark.createDataFrame([(1, "package", "A", Decimal(15)), (2, "finished", "B", Decimal(10)), (3, "finished", "C", None), (4, "package", "D", Decimal(5))],
                                    "product_id long, product_type string, product_name string, selling_price decimal(10,2)")
    items = spark.createDataFrame([(1, 2, None), (1, 2, Decimal(1)), (1, 3, Decimal(1))], "package_id long, product_id long, quantity decimal(10,2)")
    got = {r.product_id: (r.list_total, r.saving, r.saving_rate, r.item_count, r.unpriced_items) for r in prices.package_list_price(product, items).collect()}
    assert got == {1: (20, 5, 25.0, 3, 1), 4: (None, None, None, 0, 0)}


def test_loading_jobs_run_twice_change_nothing(spark, tiny):
    jobs = ((quality.sales_staging_migrate_job, "sales_fact", "sales_detail_id"), (prices.default_sku_fill_job, "added_sku", "sku_id"),
            (platform.platform_metrics_load_job, "platform_daily_metrics", None))
    for job, table, key in jobs:
        first = job(spark, tiny).count()
        rows = spark.read.parquet(table_path(spark, table, tiny)).count()
        assert job(spark, tiny).count() == first and rows > 0
        again = spark.read.parquet(table_path(spark, table, tiny))
        assert again.count() == rows
        if key:
            assert again.where(f"{key} is null").count() == 0 and again.select(key).distinct().count() == rows


def test_lasting_tables_follow_a_changed_source(spark, tiny, tmp_path):
    source = str(tmp_path)
    copy = lambda name, df: df.write.mode("overwrite").parquet(f"{source}/{name}.parquet")
    read = lambda name: spark.read.parquet(f"{tiny}/{name}.parquet")
    for name in ("product", "recipe_line", "product_sku"):
        copy(name, read(name))
    assert recipes.yield_refresh_job(spark, source).count() > 0
    assert recipes.yield_refresh_job(spark, source).count() == 0
    copy("recipe_line", read("recipe_line").withColumn("usage_yield_rate", F.lit(0.5).cast("decimal(5,4)")))
    changed = recipes.yield_refresh_job(spark, source)
    assert changed.count() > 0 and changed.where("new_yield_rate <> 0.5").count() == 0
    assert recipes.yield_refresh_job(spark, source).count() == 0

    added = {r.product_id for r in prices.default_sku_fill_job(spark, source).collect()}
    own = read("product_sku").limit(1).withColumns({"product_id": F.lit(min(added)), "sku_id": F.lit(10 ** 9), "sku_code": F.lit("own"), "is_default": F.lit(True)})
    copy("product_sku", read("product_sku").unionByName(own))
    assert {r.product_id for r in prices.default_sku_fill_job(spark, source).collect()} == added - {min(added)}


def test_only_own_folders_are_removed(spark, tmp_path):
    own = new_output_path(spark, "own")
    spark.range(3).write.parquet(own)
    remove_own_folder(spark, own)
    assert not exists(spark, own)
    try:
        remove_own_folder(spark, str(tmp_path))
    except ValueError:
        assert tmp_path.exists()
    else:
        raise AssertionError("a folder of someone else was removed")
