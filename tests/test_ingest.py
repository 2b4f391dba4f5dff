"""Landing readers, block-structured sheets, child replacement and material
conforming, on small rows built here (including odd ones)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mensa.operators.blocks import forward_fill_blocks
from mensa.operators.dedup import replace_children
from mensa.plans import catalog
from mensa.sources import landing


def test_read_landing_keeps_file_names(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, body in (("a.csv", "store_code,qty\nST01,2\nST02,\n"), ("b.csv", "store_code,qty\nST03,5\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    rows = landing.read_landing(spark, folder, "csv", "store_code string, qty int").collect()
    got = sorted((r.store_code, r.qty, r.source_file) for r in rows)
    assert got == [("ST01", 2, "a.csv"), ("ST02", None, "a.csv"), ("ST03", 5, "b.csv")]


def test_ingest_sales_staging_renames_and_stamps(spark):
    raw = spark.createDataFrame(
        [(0, "ST01", "2025-01-02", "FP00001", "面", "2", "20.00", "1.00", "19.00", "x.xlsx"),
         (1, "ST01", None, "fp00002 ", "汤", None, "5", "0", "5", "x.xlsx")],
        "row_ordinal long, `门店编码` string, `销售日期` string, `产品编码` string, `产品名称` string, "
        "`销售数量` string, `销售额(折前)` string, `菜品优惠` string, `菜品收入(折后)` string, source_file string")
    out = landing.ingest_sales_staging(raw, batch_id="B1")
    assert {"store_code", "sales_date", "product_code", "sales_quantity", "batch_id", "source_row"} <= set(out.columns)
    assert "row_ordinal" not in out.columns
    rows = sorted(out.collect(), key=lambda r: r.source_row)
    assert [r.source_row for r in rows] == [2, 3]
    assert {r.batch_id for r in rows} == {"B1"}
    assert str(rows[0].sales_date) == "2025-01-02" and rows[1].sales_date is None
    assert float(rows[0].product_revenue) == 19.0 and rows[1].sales_quantity is None
    assert dict(out.dtypes)["sales_quantity"] == "decimal(10,2)"


def test_ingest_sales_staging_rejects_a_sheet_without_a_column(spark):
    raw = spark.createDataFrame([(0, "ST01")], "row_ordinal long, `门店编码` string")
    with pytest.raises(ValueError, match="产品编码"):
        landing.ingest_sales_staging(raw)


def test_sheets_with_different_headers_are_staged_together(spark):
    # Made-up sheets: the second one has no product code at all, the third has a column more.
    good = {header: "3" for header in landing.SALES_SHEET_HEADERS} | {"销售日期": "2025-01-02"}
    rows = [("a", 2, good), ("a", 3, good | {"销售数量": "x", "销售日期": "?"}), ("b", 2, {k: v for k, v in good.items() if k != "产品编码"}), ("c", 2, good | {"备注": ""})]
    staged, rejected = landing.stage_sales_sheets(spark.createDataFrame(rows, "sheet string, sheet_row int, cells map<string,string>"))
    got = {(r.sheet, r.sheet_row): (str(r.sales_date), r.sales_quantity) for r in staged.collect()}
    assert got == {("a", 2): ("2025-01-02", 3), ("a", 3): ("None", None), ("c", 2): ("2025-01-02", 3)}
    assert [(r.sheet, r.missing) for r in rejected.collect()] == [("b", ["产品编码"])]


def test_ingest_daily_operations_splits_measures(spark):
    raw = spark.createDataFrame(
        [("2025-03-01", "ST01", "10", "25", "1200", "1000.50", "300", None, "200", "12", "480.5"),
         ("2025-03-02", "ST02", None, "4", "90", "80", None, None, None, None, None)],
        "`日期` string, store_code string, `单量` string, `人数` string, `销售额` string, `实收金额` string, "
        "pay_cash string, pay_wechat string, pay_alipay string, meituan_orders string, meituan_revenue string")
    orders, payments, groupbuy = landing.ingest_daily_operations(raw)
    o = {r.store_code: r for r in orders.collect()}
    assert o["ST01"].order_count == 10 and o["ST02"].order_count == 0
    assert float(o["ST01"].revenue) == 1000.5 and float(o["ST01"].discount) == 0.0
    pays = {(r.store_code, r.payment_method): float(r.amount) for r in payments.collect()}
    assert len(pays) == 2 * len(landing.DAILY_PAYMENTS)
    assert pays[("ST01", "cash")] == 300.0 and pays[("ST01", "wechat")] == 0.0 and pays[("ST01", "card")] == 0.0
    gb = {(r.store_code, r.platform_type): (r.orders, float(r.revenue)) for r in groupbuy.collect()}
    assert gb[("ST01", "meituan")] == (12, 480.5) and gb[("ST01", "douyin")] == (0, 0.0)
    assert str(orders.where(F.col("store_code") == "ST01").first().business_date) == "2025-03-01"


def test_ingest_daily_operations_requires_columns(spark):
    raw = spark.createDataFrame([("2025-03-01",)], "`日期` string")
    with pytest.raises(ValueError, match="order_count"):
        landing.ingest_daily_operations(raw, "ST01")


def test_ingest_order_detail_header_is_first_row(spark):
    rows = spark.createDataFrame(
        [("O1", 2, "堂食", 3, "FP1"), ("O1", 1, "外卖", 2, "FP2"), ("O2", 5, None, None, "FP3")],
        "order_code string, row_no int, order_type_label string, guest_count int, product_code string")
    headers, items = landing.ingest_order_detail(rows, header_columns=("order_type_label", "guest_count"))
    got = {r.order_code: (r.order_type_label, r.guest_count) for r in headers.collect()}
    assert got == {"O1": ("外卖", 2), "O2": (None, None)}
    assert items.count() == 3


def test_forward_fill_blocks(spark):
    # A made-up recipe sheet: the dish name stands on the first row of each block.
    rows = spark.createDataFrame(
        [("f", "s", 1, "标题", None, None), ("f", "s", 2, "红烧肉", "猪肉", "500"), ("f", "s", 3, None, "酱油", "20"),
         ("f", "s", 4, None, "合计", None), ("f", "s", 5, "番茄炒蛋", "番茄", "200"), ("f", "s", 6, None, "鸡蛋", "2"),
         ("f", "t", 1, None, "孤行", "1")],
        "file string, sheet string, row_no int, dish string, ingredient string, qty string")
    out = forward_fill_blocks(rows, ["file", "sheet"], "row_no", "dish",
                              skip=(F.col("dish") == "标题") | (F.col("ingredient") == "合计"))
    got = sorted((r.sheet, r.row_no, r.dish, r.seq, r.is_first) for r in out.collect())
    assert got == [("s", 2, "红烧肉", 1, True), ("s", 3, "红烧肉", 2, False),
                   ("s", 5, "番茄炒蛋", 1, True), ("s", 6, "番茄炒蛋", 2, False)]


def test_a_long_sheet_is_filled_across_tasks(spark):
    # A made-up sheet with a title on every 7,000th row.
    rows = spark.range(1, 30_001).select(F.lit("s").alias("sheet"), F.col("id").alias("row_no"),
                                         F.when(F.col("id") % 7_000 == 1, F.concat(F.lit("dish "), F.col("id"))).alias("dish"))
    filled = forward_fill_blocks(rows, ["sheet"], "row_no", "dish")
    wrong = filled.where((F.col("dish") != F.concat(F.lit("dish "), F.col("row_no") - F.col("seq") + 1)) | (F.col("seq") > 7_000))
    assert filled.count() == 30_000 and wrong.count() == 0


def test_unit_table_follows_chains_and_reports_contradictions(spark):
    products = spark.createDataFrame([(1, "g"), (2, "ml"), (3, "g")], "product_id long, base_unit string")
    # Product 1 has two packs of different weight, product 3 two of the same.
    sku = spark.createDataFrame([(1, 500), (1, 1000), (2, 750), (2, 0), (3, 250), (3, 250)], "product_id long, base_unit_quantity int").withColumn("is_active", F.lit(True))
    got = {(r.product_id, r.from_unit, r.to_unit): r for r in catalog.unit_conversion_table(products, sku).collect()}
    litre = got[2, "pack", "l"]
    assert abs(litre.factor - 0.75) < 1e-12 and litre.hops == 2 and not litre.contradicts
    jin = got[1, "jin", "pack"]
    assert jin.contradicts and (jin.lowest, jin.highest) == (0.5, 1.0) and got[1, "kg", "jin"].factor == 2 and not got[1, "kg", "jin"].contradicts
    assert got[3, "liang", "kg"].factor == 0.05 and not got[3, "pack", "kg"].contradicts and (2, "pack", "g") not in got


def test_replace_children(spark):
    current = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "parent long, seq int, v string")
    batch = spark.createDataFrame([(1, 1, "x"), (3, 1, "y")], "parent long, seq int, v string")
    got = sorted(tuple(r) for r in replace_children(current, batch, "parent").collect())
    assert got == [(1, 1, "x"), (2, 1, "c"), (3, 1, "y")]


def test_unit_conversion_closure(spark):
    edges = spark.createDataFrame(
        [("kg", "g", 1000.0, None), ("g", "kg", 0.001, None), ("jin", "g", 500.0, None), ("box", "piece", 12.0, 7),
         ("bad", "g", 0.0, None)],
        "from_unit string, to_unit string, factor double, product_id long")
    out = catalog.unit_conversion_closure(edges)
    got = {(r.from_unit, r.to_unit, r.product_id): float(r.factor) for r in out.collect()}
    assert got[("kg", "g", None)] == 1000.0 and got[("g", "kg", None)] == 0.001
    assert got[("g", "jin", None)] == pytest.approx(0.002)
    assert got[("piece", "box", 7)] == pytest.approx(1 / 12, rel=1e-8)
    assert ("g", "bad", None) not in got
    assert out.count() == out.select("from_unit", "to_unit", "product_id").distinct().count()


def test_link_products(spark):
    rows = spark.createDataFrame([(1, "盐", "raw_material", None), (2, "盐", "semi_finished", None),
                                  (3, "糖", "raw_material", 99), (4, None, "raw_material", None)],
                                 "line long, ingredient_name string, ingredient_type string, ingredient_id long")
    product = spark.createDataFrame([(10, "盐", "raw_material"), (11, "盐", "raw_material"), (12, "糖", "raw_material")],
                                    "product_id long, product_name string, product_type string")
    got = {r.line: r.ingredient_id for r in catalog.link_products(rows, product).collect()}
    assert got == {1: 10, 2: None, 3: 99, 4: None}


def test_conform_raw_materials(spark):
    rows = spark.createDataFrame(
        [("酱油", "500ml/瓶", 10.0, 500.0, "海天", None, "调料"), ("鸡蛋", "30个/盒", 15.0, 30.0, None, "山东", "蛋类"),
         ("面粉", "25kg/袋", 100.0, 0.0, None, None, "未知"), ("盐", None, 2.0, 400.0, None, None, None)],
        "name string, spec string, base_price double, base_qty double, brand string, origin string, "
        "category_label string")
    codes = spark.createDataFrame([("调料", "SEASONING"), ("蛋类", "EGG")], "category_label string, category_code string")
    got = {r.name: r for r in catalog.conform_raw_materials(rows, codes).collect()}
    assert got["酱油"].base_unit == "ml" and float(got["酱油"].unit_price) == 0.02
    # a sack with a stated weight is measured by that weight
    assert got["鸡蛋"].base_unit == "piece" and got["面粉"].base_unit == "g" and got["盐"].base_unit == "g"
    assert float(got["面粉"].unit_price) == 0.0
    assert got["鸡蛋"].description == "- / 30个/盒 / 山东"
    assert (got["酱油"].category_code, got["面粉"].category_code, got["盐"].category_code) == (
        "SEASONING", "OTHER", "OTHER")
