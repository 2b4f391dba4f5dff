"""Stock ledger: block-split scans and the moving-average fold against a
sequential brute force."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from mensa.operators.scan import running_sum
from mensa.plans import inventory as inv

LEDGER_SCHEMA = ("transaction_id long, warehouse_id long, product_id long, transaction_type string, "
                 "transaction_time timestamp_ntz, quantity decimal(12,3), unit_cost decimal(10,4), "
                 "batch_number string, expiry_date date, recorded_at timestamp_ntz")


def sequential_balances(df: pd.DataFrame) -> dict:
    df = df.drop_duplicates("transaction_id").sort_values(["transaction_time", "transaction_id"]).copy()
    df["bk"] = df["batch_number"].fillna("<null>")
    out = {}
    for key, g in df.groupby(["warehouse_id", "product_id", "bk"], sort=False):
        on, avg, lpp, neg = None, None, None, False
        for r in g.itertuples():
            q = float(r.quantity)
            c = None if pd.isna(r.unit_cost) else float(r.unit_cost)
            if on is None:
                on, avg, lpp = q, c, r.unit_cost
            else:
                if q > 0 and c is not None:
                    s = on + q
                    avg = None if s == 0 else (on * (avg or 0.0) + q * c) / s
                on += q
                if r.transaction_type == "purchase":
                    lpp = r.unit_cost
            neg = neg or on < 0
        out[key] = (on, avg, None if pd.isna(lpp) else float(lpp), neg)
    return out


def check_against_sequential(spark, root, drop_copies_in_scan=False):
    raw = spark.read.parquet(f"{root}/inventory_transaction.parquet")
    if drop_copies_in_scan:
        got = inv.post_ledger(raw, copies_of="transaction_id").toPandas()
    else:
        got = inv.post_ledger(inv.ledger(raw)).toPandas()
    expected = sequential_balances(pd.read_parquet(f"{root}/inventory_transaction.parquet"))
    assert len(got) == len(expected)
    for r in got.itertuples():
        on, avg, lpp, neg = expected[(r.warehouse_id, r.product_id,
                                      r.batch_number if r.batch_number is not None else "<null>")]
        assert abs(float(r.on_hand) - on) < 1e-6 and bool(r.ever_negative) == neg
        got_avg = None if r.avg_cost is None or math.isnan(r.avg_cost) else r.avg_cost
        assert (got_avg is None) == (avg is None)
        if avg is not None:
            assert abs(got_avg - avg) <= 1e-6 * max(1.0, abs(avg))
        got_lpp = None if r.last_purchase_price is None or pd.isna(r.last_purchase_price) else float(
            r.last_purchase_price)
        assert got_lpp == lpp


def test_fold_matches_sequential(spark, sf001):
    check_against_sequential(spark, sf001)
    check_against_sequential(spark, sf001, drop_copies_in_scan=True)


def test_fold_matches_sequential_on_odd_rows(spark, tiny):
    check_against_sequential(spark, tiny.replace("sf0.001", "odd"))


def test_moving_average_worked_example(spark):
    # +10 @ 2, -4, +6 @ 4 -> on hand 12, average cost 3.00
    rows = spark.createDataFrame(
        [(1, 1, 5, "purchase", "2025-01-01 08:00:00", Decimal("10"), Decimal("2"), None, None, "2025-01-01 08:00:00"),
         (2, 1, 5, "consume", "2025-01-02 08:00:00", Decimal("-4"), None, None, None, "2025-01-02 08:00:00"),
         (3, 1, 5, "purchase", "2025-01-03 08:00:00", Decimal("6"), Decimal("4"), None, None, "2025-01-03 08:00:00")],
        "transaction_id long, warehouse_id long, product_id long, transaction_type string, transaction_time string, "
        "quantity decimal(12,3), unit_cost decimal(10,4), batch_number string, expiry_date date, recorded_at string"
    ).withColumns({"transaction_time": F.to_timestamp_ntz("transaction_time"),
                   "recorded_at": F.to_timestamp_ntz("recorded_at")})
    r = inv.post_ledger(rows).collect()[0]
    assert float(r.on_hand) == 12.0 and abs(r.avg_cost - 3.0) < 1e-12 and float(r.last_purchase_price) == 4.0


def test_running_sum_splits_a_hot_key_into_blocks(spark):
    # one key holds every row, spread over 40 days with several rows per
    # minute; the scan must equal a plain cumulative sum at every level split
    n = 4000
    df = spark.range(n).select(
        F.lit(1).alias("k"), F.col("id").alias("seq"),
        F.timestamp_add("SECOND", F.col("id") * 870, F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"),
        ((F.col("id") % 7) - 3).cast("decimal(12,3)").alias("q"))
    expected = pd.Series([((i % 7) - 3) for i in range(n)]).cumsum()
    for blocks in (F.to_date("ts"), [F.to_date("ts"), F.date_trunc("hour", "ts"), F.date_trunc("minute", "ts")]):
        out = running_sum(df, ["k"], ["ts", "seq"], "q", blocks, "run")
        got = out.select("seq", "run", "_rows_before", "_block_rank").toPandas().sort_values("seq")
        assert [float(x) for x in got["run"]] == [float(x) for x in expected]
        assert list(got["_rows_before"] + got["_block_rank"]) == list(range(1, n + 1))
    plan = running_sum(df, ["k"], ["ts", "seq"], "q", [F.to_date("ts"), F.date_trunc("minute", "ts")], "run") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "_b0" in plan and "_b1" in plan


def test_negative_and_before_after(spark, sf001):
    moves = inv.ledger(spark.read.parquet(f"{sf001}/inventory_transaction.parquet"))
    ba = inv.ledger_before_after_job(spark, sf001)
    assert ba.where(F.col("quantity_after") != F.col("quantity_before") + F.col("quantity")).count() == 0
    pdf = moves.toPandas().sort_values(["transaction_time", "transaction_id"])
    pdf["qf"] = pdf["quantity"].astype(float)
    pdf["run"] = pdf.groupby(["warehouse_id", "product_id"])["qf"].cumsum()
    expected = dict(zip(pdf["transaction_id"], pdf["run"]))
    assert all(abs(expected[r.transaction_id] - float(r.quantity_after)) < 1e-6 for r in ba.collect())
    neg = inv.negative_stock_check_job(spark, sf001)
    pdf["bk"] = pdf["batch_number"].fillna("<null>")
    pdf["brun"] = pdf.groupby(["warehouse_id", "product_id", "bk"])["qf"].cumsum()
    assert set(pdf.loc[pdf["brun"] < -1e-9, "transaction_id"]) == {r.transaction_id for r in neg.collect()}


def test_ledger_recent_keeps_twenty_newest(spark, sf001):
    moves = inv.ledger(spark.read.parquet(f"{sf001}/inventory_transaction.parquet"))
    recent = inv.ledger_recent(moves).toPandas()
    assert recent.groupby(["warehouse_id", "product_id"])["rank"].max().max() <= 20
    pdf = moves.toPandas().sort_values(["transaction_time", "transaction_id"], ascending=False)
    top = pdf.groupby(["warehouse_id", "product_id"]).head(20)
    assert set(top["transaction_id"]) == set(recent["transaction_id"])


def test_ledger_recent_on_raw_ledger_with_copies(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/inventory_transaction.parquet")
    recent = inv.ledger_recent(raw).toPandas()
    assert not recent.duplicated(["warehouse_id", "product_id", "rank"]).any()
    pdf = (raw.toPandas().drop_duplicates("transaction_id")
           .sort_values(["transaction_time", "transaction_id"], ascending=False))
    pdf["rank"] = pdf.groupby(["warehouse_id", "product_id"]).cumcount() + 1
    top = pdf[pdf["rank"] <= 20]
    assert dict(zip(top["transaction_id"], top["rank"])) == dict(zip(recent["transaction_id"], recent["rank"]))
