"""Scoped access, cost protection and change logs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from mensa.functions.rules import cost_band
from mensa.plans import access, changes
from mensa.sources.tables import Tables


def test_scope_join_equals_disjunctive_rule(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r.employee_id, r.store_id) for r in access.accessible_stores(t.staff_role, t.store).collect()}
    roles = pd.read_parquet(f"{sf001}/staff_role.parquet")
    stores = pd.read_parquet(f"{sf001}/store.parquet")
    stores = stores[stores.is_active]
    expected = set()
    for r in roles[roles.is_active].itertuples():
        for s in stores.itertuples():
            if (r.scope_type == "global" or (r.scope_type == "brand" and r.scope_id == s.brand_id)
                    or (r.scope_type == "store" and r.scope_id == s.store_id)):
                expected.add((r.employee_id, s.store_id))
    assert got == expected


def test_row_level_filter_only_visible_stores(spark, sf001):
    rows = access.row_level_sales_filter_job(spark, sf001)
    t = Tables(spark, sf001)
    manager = access.area_manager(t.staff_role).collect()[0].employee_id
    visible = {r.store_id for r in access.accessible_stores(t.staff_role, t.store)
               .where(F.col("employee_id") == manager).collect()}
    assert {r.store_id for r in rows.select("store_id").distinct().collect()} <= visible
    assert rows.count() == rows.select("order_id").distinct().count()


def test_cost_round_trip_and_wrong_key(spark, sf001):
    out = access.protect_cost_columns_job(spark, sf001)
    product = Tables(spark, sf001).product.select("product_id", "current_cost")
    joined = out.join(product, "product_id")
    assert joined.where(~F.col("restored_cost").eqNullSafe(F.col("current_cost"))).count() == 0
    assert out.where(F.col("wrong_key_cost").isNotNull()).count() == 0
    assert "binary" not in [f.dataType.simpleString() for f in out.schema.fields]


def test_cost_bands(spark):
    values = spark.createDataFrame([(None,), (9.99,), (10.0,), (123.45,), (199.99,), (200.0,)], "c double")
    assert [r.b for r in values.select(cost_band(F.col("c")).alias("b")).collect()] == [
        "not set", "<10", "10-30", "100-200", "100-200", ">200"]


def test_display_by_role(spark, sf001):
    shown = access.product_cost_display_job(spark, sf001)
    viewers = shown.where(F.col("role_code").isin(*access.COST_VIEWER_ROLES) & F.col("cost_text").rlike(r"^-?\d+\.\d\d$"))
    others = shown.where(~F.col("role_code").isin(*access.COST_VIEWER_ROLES) & F.col("cost_text").rlike(r"^\d+\.\d\d$"))
    assert viewers.count() > 0 and others.count() == 0


def test_change_log_on_small_snapshots(spark):
    schema = "order_id long, status string, guests int, exported_at string"
    old = spark.createDataFrame([(1, "completed", 2, "t1"), (2, "completed", None, "t1"), (3, "pending", 1, "t1")],
                                schema)
    new = spark.createDataFrame([(1, "completed", 2, "t2"), (2, "cancelled", None, "t2"), (4, "completed", 3, "t2")],
                                schema)
    pairs = changes.joined_pairs(old, new, "order_id", ignore=("exported_at",))
    log = {r.order_id: r for r in changes.change_log(pairs, "order_id").collect()}
    assert set(log) == {2, 3, 4}
    assert log[2].operation == "UPDATE" and log[2].changed_fields == ["status"]
    assert log[3].operation == "DELETE" and log[3].after_image is None and log[3].changed_fields == []
    assert log[4].operation == "INSERT" and '"guests":3' in log[4].after_image
    assert '"guests":null' in log[2].before_image
    fields = changes.field_changes(pairs, "order_id").collect()
    assert [(f.order_id, f.field_name, f.old_value, f.new_value) for f in fields] == [
        (2, "status", "completed", "cancelled")]


def test_snapshots_of_one_table(spark):
    rows = spark.createDataFrame(
        [(1, "open", "t1"), (1, "paid", "t3"), (1, "paid", "t3"), (2, "open", "t3"), (3, "open", None), (4, "open", "t1"), (4, "late", "t2")],
        "order_id long, status string, exported_at string")
    pairs = changes.snapshot_pairs(rows, "order_id", "exported_at", "t2", ignore=("exported_at",))
    log = {r.order_id: (r.operation, r.changed_fields, r.after_image) for r in changes.change_log(pairs, "order_id").collect()}
    assert log == {1: ("UPDATE", ["status"], '{"order_id":1,"status":"paid"}'), 2: ("INSERT", [], '{"order_id":2,"status":"open"}'),
                   3: ("INSERT", [], '{"order_id":3,"status":"open"}')}


def test_change_log_job_consistent_with_field_history(spark, sf001):
    log = changes.change_log_job(spark, sf001)
    fields = changes.field_change_history_job(spark, sf001)
    updates = log.where(F.col("operation") == "UPDATE").select("order_id", F.explode("changed_fields").alias("f"))
    assert updates.count() == fields.count()
    assert updates.join(fields, (updates.order_id == fields.order_id) & (updates.f == fields.field_name),
                        "left_anti").count() == 0
