"""Name matching tiers, SKU codes, price versions, permissions, protected
recipe items, transfer legs and the source-versus-target validation rounds."""

from __future__ import annotations

import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mensa.plans import access, catalog, inventory, prices, quality, recipes
from mensa.sources.tables import Tables


def test_match_names_alias_tier(spark):
    names = spark.createDataFrame([("鸡肉面",), ("雞肉麵",), ("鸡丁",), ("无此菜",), (None,)], "product_name string")
    product = spark.createDataFrame([(5, "鸡肉面"), (3, "鸡肉面"), (9, "宫保鸡丁")], "product_id long, product_name string")
    aliases = spark.createDataFrame([("雞丁", "宫保鸡丁")], "alias_name string, product_name string")
    got = {r.product_name: (r.product_id, r.tier)
           for r in catalog.resolve_product_names(names, product, aliases).collect()}
    assert got == {"鸡肉面": (3, "exact"), "雞肉麵": (3, "normalised"), "鸡丁": (9, "alias"),
                   "无此菜": (None, "none"), None: (None, "none")}
    plain = {r.product_name: r.tier for r in catalog.resolve_product_names(names, product).collect()}
    assert plain["鸡丁"] == "none"


def test_resolve_yields_defaults_to_one(spark):
    names = spark.createDataFrame([("土豆",), ("土豆 ",), ("洋葱",)], "product_name string")
    yields = spark.createDataFrame([("土豆", Decimal("0.85"))], "product_name string, yield_rate decimal(5,4)")
    got = {r.product_name: (r.yield_rate, r.tier) for r in catalog.resolve_yields(names, yields).collect()}
    assert got == {"土豆": (0.85, "exact"), "土豆 ": (0.85, "normalised"), "洋葱": (1.0, "none")}


def test_assign_sku_codes(spark):
    product = spark.createDataFrame([(1, "RM00001"), (2, "RM00002")], "product_id long, product_code string")
    sku = spark.createDataFrame([(1, "RM00001-SKU-01"), (1, "RM00001-SKU-02")], "product_id long, sku_code string")
    variants = spark.createDataFrame([(1, "b pack"), (1, "a pack"), (2, "box")], "product_id long, sku_name string")
    got = sorted((r.product_id, r.sku_name, r.sku_code) for r in prices.assign_sku_codes(variants, sku, product).collect())
    assert got == [(1, "a pack", "RM00001-SKU-03"), (1, "b pack", "RM00001-SKU-04"), (2, "box", "RM00002-SKU-01")]


def _brute_versions(rows):
    """Versions by plain iteration over (product, supplier) histories."""
    daily = {}
    for p, s, d, price in rows:
        if price is None:
            continue
        daily.setdefault((p, s, d), []).append(price)
    series = {}
    for (p, s, d), v in daily.items():
        series.setdefault((p, s), []).append((d, round(sum(v) / len(v), 6)))
    out = {}
    for key, days in series.items():
        days.sort()
        starts = [(d, v, prev) for i, (d, v) in enumerate(days)
                  for prev in [days[i - 1][1] if i else None] if prev is None or v != prev]
        for i, (d, v, prev) in enumerate(starts):
            end = starts[i + 1][0] - datetime.timedelta(days=1) if i + 1 < len(starts) else None
            rate = round((v - prev) / prev * 100, 2) if prev else None
            out[(*key, d)] = (end, v, prev, rate, end is None)
    return out


def test_price_change_rate_history_matches_brute_force(spark):
    d = datetime.date
    rows = [(1, 7, d(2025, 1, 1), 2.0), (1, 7, d(2025, 1, 1), 4.0), (1, 7, d(2025, 1, 3), 3.0),
            (1, 7, d(2025, 1, 9), 3.3), (1, 7, d(2025, 2, 1), 3.3), (1, 8, d(2025, 1, 5), 1.0),
            (2, 7, d(2025, 1, 2), None), (2, 7, d(2025, 1, 4), 0.0), (2, 7, d(2025, 1, 6), 5.0)]
    df = spark.createDataFrame(rows, "product_id long, supplier_id long, price_date date, base_unit_price double")
    got = {(r.product_id, r.supplier_id, r.start_date): (r.end_date, r.price, r.previous_price, r.change_rate,
                                                          r.is_current)
           for r in prices.price_change_rate_history(df).collect()}
    assert got == _brute_versions(rows)


def test_price_change_rate_history_runs_on_tables(spark, sf001):
    out = prices.price_change_rate_history_job(spark, sf001)
    key = ["product_id", "supplier_id", "start_date"]
    assert out.count() == out.select(*key).distinct().count()
    assert out.where(F.col("is_current")).count() == out.select("product_id", "supplier_id").distinct().count()


def test_effective_permissions(spark):
    d = datetime.date
    staff = spark.createDataFrame(
        [(1, "finance", "global", None, d(2024, 1, 1), None, True),
         (2, "waiter", "store", 11, d(2024, 1, 1), d(2025, 12, 31), True),
         (3, "chef", "store", 12, d(2025, 7, 1), None, True),
         (4, "area_manager", "brand", 1, d(2024, 1, 1), None, True),
         (5, "cashier", "store", 11, None, None, False)],
        "employee_id long, role_code string, scope_type string, scope_id long, effective_date date, "
        "expiry_date date, is_active boolean")
    store = spark.createDataFrame([(11, 1, True), (12, 1, True), (13, 2, False)],
                                  "store_id long, brand_id long, is_active boolean")
    perms = access.default_role_permissions(spark, staff)
    got = {(r.employee_id, r.permission_code, r.store_id)
           for r in access.effective_permissions(staff, store, perms, "2025-06-30").collect()}
    assert got == {(1, "view_sales", 11), (1, "view_sales", 12), (1, "view_sales", None),
                   (1, "view_cost", 11), (1, "view_cost", 12), (1, "view_cost", None),
                   (2, "view_sales", 11)}


def test_effective_permissions_runs_on_tables(spark, sf001):
    out = access.effective_permissions_job(spark, sf001)
    assert set(out.columns) == {"employee_id", "permission_code", "store_id"}
    assert out.count() == out.distinct().count()


def test_recipe_item_cost_full_restores_prices(spark, sf001):
    t = Tables(spark, sf001)
    key = access.cipher_key(spark)
    protected = access.protect_recipe_prices(spark, t.recipe_line, key)
    assert dict(protected.dtypes)["unit_price"] == "binary"
    full = access.recipe_item_cost_full(protected, t.product, key)
    plain = recipes.line_costs(t.recipe_line, t.product).where(F.col("status") == "approved")
    a = {(r.recipe_id, r.line_no): (r.line_cost, r.price_source) for r in full.collect()}
    b = {(r.recipe_id, r.line_no): (r.line_cost, r.price_source) for r in plain.collect()}
    assert a == b and len(a) > 0
    wrong = access.recipe_item_cost_full(protected, t.product, key + "-other")
    assert wrong.where(F.col("price_source") == "line").count() == 0


def test_cipher_key_of_a_cluster_session():
    conf = {}
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf=SimpleNamespace(get=conf.get, set=conf.__setitem__))
    with pytest.warns(UserWarning, match="only this session can read"):
        key = access.cipher_key(cluster)
    assert len(key) == 44 and access.cipher_key(cluster) == key
    conf["spark.mensa.cost.secret.key"] = "a passphrase made up for this test"
    assert access.cipher_key(cluster) == "a passphrase made up for this test"


def test_recipe_item_cost_full_without_passphrase_on_a_cluster(spark, tmp_path, monkeypatch):
    spark.createDataFrame(
        [(1, 1, 7, 1, True, "approved", 8, Decimal("2"), Decimal("1.5"), None, None, 1, True), (1, 2, 7, 1, True, "approved", 9, Decimal("3"), None, None, None, 1, False)],
        "recipe_id long, line_no int, product_id long, brand_id long, is_current boolean, status string, ingredient_id long, quantity decimal(12,3), "
        "unit_price decimal(18,6), usage_yield_rate decimal(5,4), waste_rate decimal(5,4), yield_quantity int, is_main_ingredient boolean").write.parquet(f"{tmp_path}/recipe_line.parquet")
    spark.createDataFrame([(8, "raw", None), (9, "raw", Decimal("4"))], "product_id long, product_type string, current_cost decimal(10,4)").write.parquet(f"{tmp_path}/product.parquet")
    monkeypatch.setattr(access, "is_local", lambda session: False)
    session = spark.newSession()
    with pytest.warns(UserWarning, match="only this session can read"):
        rows = access.recipe_item_cost_full_job(session, str(tmp_path)).collect()
    assert {(r.line_no, r.price_source, float(r.line_cost)) for r in rows} == {(1, "line", 3.0), (2, "product", 12.0)}


def test_transfer_legs(spark):
    transfers = spark.createDataFrame([(1, 10, 20, datetime.datetime(2025, 1, 1, 9))],
                                      "transfer_id long, from_warehouse_id long, to_warehouse_id long, "
                                      "transfer_time timestamp")
    items = spark.createDataFrame([(1, 3, Decimal("2.500"), Decimal("4.2000"), None), (2, 3, Decimal("1"), None, "B")],
                                  "transfer_id long, product_id long, quantity decimal(12,3), unit_cost decimal(10,4), "
                                  "batch_number string")
    got = sorted((r.warehouse_id, r.transaction_type, float(r.quantity), r.unit_cost)
                 for r in inventory.transfer_legs(transfers, items).collect())
    assert got == [(10, "transfer_out", -2.5, None), (20, "transfer_in", 2.5, Decimal("4.2000"))]


def test_validation_rounds(spark):
    src = spark.createDataFrame([(1, 100, 2.0, "g"), (1, 101, 1.0, "g"), (1, 102, 5.0, "g"), (2, 100, 1.0, "kg")],
                                "p long, i long, q double, u string")
    tgt = spark.createDataFrame([(1, 100, 2.0, "g"), (1, 101, 1.5, "g"), (1, 103, 1.0, "g"), (2, 100, 1.0, "g"),
                                 (3, 100, 0.0, "g")], "p long, i long, q double, u string")
    structure = {(r.p, r.i): r.status for r in quality.validate_structure(src, tgt, ["p"], "i").collect()}
    assert structure == {(1, 100): "both", (1, 101): "both", (1, 102): "missing", (1, 103): "extra",
                         (2, 100): "both", (3, 100): "extra"}
    calc = {(r.p, r.i): r.status for r in quality.validate_calculation(src, tgt, ["p", "i"], "q", "u").collect()}
    assert calc == {(1, 100): "match", (1, 101): "quantity_differs", (1, 102): "missing", (1, 103): "extra",
                    (2, 100): "unit_differs", (3, 100): "extra"}
    summary = quality.structure_summary(quality.validate_structure(src, tgt, ["p"], "i"), ["p"])
    logic = {r.p: (r.source_items, r.target_items, r.target_without_source, r.trend)
             for r in quality.validate_logic(summary, ["p"]).collect()}
    assert logic == {1: (3, 3, False, "same"), 2: (1, 1, False, "same"), 3: (0, 1, True, "increase")}


def test_recipe_version_diff(spark):
    d = datetime.date
    cols = ("recipe_id long, recipe_code string, product_id long, version string, brand_id long, effective_date date, "
            "is_current boolean, status string, yield_quantity decimal(10,2), line_no int, ingredient_id long, "
            "quantity decimal(10,3), unit_code string")
    rows = [(1, "R1", 7, "v1", None, d(2024, 1, 1), False, "archived", Decimal(1), 1, 3, Decimal(100), "g"),
            (1, "R1", 7, "v1", None, d(2024, 1, 1), False, "archived", Decimal(1), 2, 4, Decimal(10), "g"),
            (2, "R2", 7, "v2", None, d(2025, 1, 1), True, "approved", Decimal(1), 1, 3, Decimal(120), "g"),
            (2, "R2", 7, "v2", None, d(2025, 1, 1), True, "approved", Decimal(1), 2, 5, Decimal(1), "piece"),
            (3, "R3", 8, "v1", None, d(2025, 1, 1), True, "approved", Decimal(1), 1, 3, Decimal(5), "g")]
    out = quality.recipe_version_diff(spark.createDataFrame(rows, cols))
    got = {r.ingredient_id: (r.previous_recipe_id, r.current_recipe_id, r.status, r.previous_items, r.current_items,
                             r.trend) for r in out.collect()}
    assert got == {3: (1, 2, "quantity_differs", 2, 2, "same"), 4: (1, 2, "missing", 2, 2, "same"),
                   5: (1, 2, "extra", 2, 2, "same")}


def test_recipe_version_diff_runs_on_tables(spark, sf001):
    out = quality.recipe_version_diff_job(spark, sf001)
    key = ["product_id", "brand_id", "ingredient_id"]
    assert out.count() == out.select(*key).distinct().count()
    assert out.where(F.col("previous_recipe_id") == F.col("current_recipe_id")).count() == 0
