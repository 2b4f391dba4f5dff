"""Streaming twins equal their batch jobs, survive restarts and replays."""

from __future__ import annotations

import os
import re

import pandas as pd
from pyspark.sql import functions as F

from mensa.plans import inventory as inv
from mensa.plans import orders, prices
from mensa.plans.recipes import current_recipe_of, unit_cost_table
from mensa.session import new_output_path
from mensa.sources.tables import Tables
from mensa.streaming import jobs as S
from mensa.streaming.sinks import new_checkpoint, read_stream
from tests.conftest import assert_same


def test_sales_cost_twin(spark, sf001):
    got = S.stream_sales_cost_job(spark, sf001)
    batch = orders.order_item_enrich_job(spark, sf001).select(*got.columns)
    assert_same(got, batch.toPandas(), ["order_item_id"])


def test_dedup_upsert_twin(spark, sf001):
    got = S.stream_dedup_upsert_job(spark, sf001)
    batch = orders.latest_orders(Tables(spark, sf001).sales_order).select(*got.columns)
    assert_same(got, batch.toPandas(), ["order_id"])


def test_order_totals_twin(spark, sf001):
    got = S.stream_order_totals_job(spark, sf001)
    lines = orders.known_product_lines(Tables(spark, sf001).sales_order_item, Tables(spark, sf001).product)
    batch = orders.order_totals(lines).select("order_id", F.col("line_count").cast("bigint"),
                                              F.col("subtotal_amount").cast("decimal(20,2)"),
                                              F.col("discount_amount").cast("decimal(20,2)"),
                                              F.col("final_amount").cast("decimal(20,2)"))
    assert_same(got, batch.toPandas(), ["order_id"])


def test_price_alerts_twin(spark, sf001):
    got = S.stream_price_alerts_job(spark, sf001)
    t = Tables(spark, sf001)
    derived = prices.PriceViews(t).derived(t.store_purchase_price)
    batch = derived.where(F.col("variance_level").isin("critical", "high", "critical_low", "low")).select(
        "price_id", "store_id", "sku_id", "variance_rate", "variance_level",
        F.when(F.col("variance_level").isin("critical", "critical_low"), 1).otherwise(2).cast("int").alias("severity"))
    assert_same(got, batch.toPandas(), ["price_id"])


def test_store_kpi_twin(spark, sf001):
    got = S.stream_store_kpi_job(spark, sf001)
    batch = S.hourly_kpis(orders.latest_orders(Tables(spark, sf001).sales_order))
    assert_same(got, batch.toPandas(), ["store_id", "window_start"])


def _inventory_batch(spark, root):
    moves = inv.ledger(spark.read.parquet(f"{root}/inventory_transaction.parquet"))
    late = F.col("recorded_at") > F.col("transaction_time") + F.expr("INTERVAL 24 HOURS")
    counts = moves.groupBy("warehouse_id", "product_id").agg(F.count_if(late).alias("late_count"))
    folded = inv.post_ledger(moves.where(~late), inv.ITEM_KEYS).select(
        "warehouse_id", "product_id", "on_hand", "avg_cost")
    return counts.join(folded, ["warehouse_id", "product_id"], "left").select(
        "warehouse_id", "product_id",
        F.coalesce(F.col("on_hand"), F.lit(0)).cast("decimal(22,3)").alias("on_hand"), "avg_cost",
        F.col("late_count").cast("bigint").alias("late_count"))


def test_inventory_twin(spark, sf001):
    got = S.stream_inventory_job(spark, sf001)
    assert_same(got, _inventory_batch(spark, sf001).toPandas(), ["warehouse_id", "product_id"], tol=1e-6)


def _split_files(source: str, target: str, parts: int) -> list[str]:
    pdf = pd.read_parquet(source)
    os.makedirs(target)
    names = []
    size = -(-len(pdf) // parts)
    for i in range(parts):
        name = f"{target}/part-{i:03d}.parquet"
        pdf.iloc[i * size:(i + 1) * size].to_parquet(name, index=False)
        names.append(name)
    return names


def test_inventory_restart_from_checkpoint(spark, sf001, tmp_path):
    # the ledger arrives as 4 files; the stream stops after 2 and resumes from its checkpoint
    staged = str(tmp_path / "staged")
    files = _split_files(f"{sf001}/inventory_transaction.parquet", str(tmp_path / "all"), 4)
    os.makedirs(staged)
    ckpt = new_checkpoint(spark, "restart")
    balances, late = new_output_path(spark, "restart_bal"), new_output_path(spark, "restart_late")
    for f in files[:2]:
        os.link(f, f"{staged}/{os.path.basename(f)}")
    S.stream_inventory(read_stream(spark, staged, 1), balances, late, ckpt)
    for f in files[2:]:
        os.link(f, f"{staged}/{os.path.basename(f)}")
    sink, quarantine = S.stream_inventory(read_stream(spark, staged, 1), balances, late, ckpt)
    got = sink.read(spark).select("warehouse_id", "product_id", F.col("on_hand").cast("decimal(22,3)").alias(
        "on_hand"), "avg_cost", "late_count")
    assert_same(got, _inventory_batch(spark, sf001).toPandas(), ["warehouse_id", "product_id"], tol=1e-6)
    late_ids = quarantine.read(spark).select("transaction_id")
    assert late_ids.count() == late_ids.distinct().count()


def test_upsert_sink_replay_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    sink = S.UpsertSink(new_output_path(spark, "replay"), ["order_id"], ["exported_at"], S.bucket("order_id", 4))
    batch = t.sales_order
    sink(batch, 0)
    first = sink.read(spark)
    snapshot = first.toPandas().sort_values("order_id").reset_index(drop=True)
    sink(batch, 0)
    again = sink.read(spark).toPandas().sort_values("order_id").reset_index(drop=True)
    assert len(snapshot) == len(again) == batch.select("order_id").distinct().count()
    assert snapshot.equals(again)


def test_sales_cost_stream_is_exact_once_over_files(spark, sf001, tmp_path):
    files = _split_files(f"{sf001}/sales_order_item.parquet", str(tmp_path / "items"), 3)
    t = Tables(spark, sf001)
    sink = S.stream_sales_cost(read_stream(spark, os.path.dirname(files[0]), 1), t.product,
                               current_recipe_of(t.recipe_line), unit_cost_table(t),
                               new_output_path(spark, "sc_files"), new_checkpoint(spark, "sc_files"))
    got = sink.read(spark)
    assert got.count() == got.select("order_item_id").distinct().count()
    assert got.count() == orders.order_item_enrich_job(spark, sf001).count()


def test_late_files_lose_no_rows(spark, tmp_path, tiny):
    # files arrive newest first, so every later file is far behind
    source = str(tmp_path / "orders")
    files = _split_files(f"{tiny}/sales_order.parquet", str(tmp_path / "parts"), 3)
    os.makedirs(source)
    checkpoint, path = new_checkpoint(spark, "late"), new_output_path(spark, "late_orders")
    for f in reversed(files):
        os.link(f, f"{source}/{os.path.basename(f)}")
        sink = S.stream_dedup_upsert(read_stream(spark, source), path, checkpoint)
    batch = orders.latest_orders(Tables(spark, tiny).sales_order)
    got = sink.read(spark)
    assert got.count() == batch.count()
    assert got.select("order_id", "exported_at").exceptAll(batch.select("order_id", "exported_at")).count() == 0


def test_cancelled_order_leaves_the_kpis(spark):
    row = spark.sql("SELECT 1L AS order_id, 7L AS store_id, TIMESTAMP_NTZ '2025-03-01 12:10:00' AS order_datetime, 2 AS guest_count, "
                    "'completed' AS order_status, TIMESTAMP_NTZ '2025-03-01 13:00:00' AS exported_at")
    sink = S.HourlyKpiSink(new_output_path(spark, "one_order"), new_output_path(spark, "one_kpi"))
    sink(row, 0)
    assert sink.read(spark).count() == 1
    sink(row.withColumns({"order_status": F.lit("cancelled"), "exported_at": F.expr("exported_at + INTERVAL 1 DAY")}), 1)
    assert sink.read(spark).count() == 0


def test_kpis_follow_every_change_and_replay(spark, tmp_path, tiny):
    # The orders arrive newest first in four batches; every batch runs twice, as after a crash.
    orders_table = Tables(spark, tiny).sales_order
    sink = S.HourlyKpiSink(new_output_path(spark, "replayed_orders"), new_output_path(spark, "replayed_kpi"))
    for epoch in range(4):
        batch = orders_table.where(F.pmod(F.xxhash64("exported_at"), F.lit(4)) == 3 - epoch)
        sink(batch, epoch)
        sink(batch, epoch)
    batch = S.hourly_kpis(orders.latest_orders(orders_table))
    assert_same(sink.read(spark), batch.toPandas(), ["store_id", "window_start"])


def test_stock_is_the_same_in_any_order_of_files(spark, tiny):
    ledger = spark.read.parquet(f"{tiny}/inventory_transaction.parquet")
    sink = S.BalanceSink(new_output_path(spark, "shuffled_stock"), new_output_path(spark, "shuffled_late"), 4)
    for epoch in range(3):
        sink(ledger.where(F.pmod(F.xxhash64("transaction_id"), F.lit(3)) == 2 - epoch), epoch)
    got = sink.balances.read(spark).drop("version")
    assert_same(got, _inventory_batch(spark, tiny).toPandas(), ["warehouse_id", "product_id"], tol=1e-6)


def test_a_batch_scans_only_the_partitions_it_holds(spark, tiny):
    orders_table = Tables(spark, tiny).sales_order
    sink = S.UpsertSink(new_output_path(spark, "pruned"), ["order_id"], ["exported_at"], S.month_of("order_datetime"))
    sink(orders_table, 0)
    one_month = orders_table.where("order_datetime >= '2025-03-01' AND order_datetime < '2025-04-01'")
    plan = sink.merge(one_month, 1)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*_part", plan)
    sink(one_month, 1)
    assert sink.read(spark).count() == orders.latest_orders(orders_table).count()
