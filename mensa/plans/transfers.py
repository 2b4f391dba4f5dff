"""Goods between warehouses: posting transfers, matching what was sent with
what arrived, and tracing batches for a recall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.operators.dedup import distinct_by
from mensa.operators.scan import carry_forward, running_sum
from mensa.operators.stage import stage
from mensa.plans.inventory import ORDER, time_blocks
from mensa.session import new_output_path
from mensa.sources.tables import Tables

# Parts into which the quantities of one product are cut for matching.
MATCH_BLOCKS = 256


def transfer_matching(moves: DataFrame) -> DataFrame:
    """Match sent with received quantities per product, oldest first.

    Laid end to end, the quantities of each side cover a line from 0 on, and a
    transfer is a piece of it.  Between two neighbouring borders of pieces there is
    one sent and one received piece: those that began last.  So there are
    hardly more matches than pieces, and no pairs are formed to find them.  What
    lies beyond the end of the shorter side is open."""
    kind, quantity = F.col("transaction_type"), F.col("quantity")
    side = F.when((kind == "transfer_out") & (quantity < 0), "out").when((kind == "transfer_in") & (quantity > 0), "in")
    rows = moves.select("transaction_id", "product_id", "transaction_time", side.alias("side"), F.abs(quantity).alias("quantity")).where("side is not null")
    pieces = running_sum(rows, ["product_id", "side"], ORDER, "quantity", time_blocks(), "end")
    piece = F.struct("transaction_id", F.col("end").cast("decimal(22,3)").alias("end"))
    pieces = pieces.withColumn("start", (F.col("end") - F.col("quantity")).cast("decimal(22,3)")).select("product_id", "side", "transaction_id", "start", "end")
    ends = pieces.groupBy("product_id", "side").agg(F.max("end").cast("decimal(22,3)").alias("start")).withColumn("side", F.lit("none"))
    starts = pieces.unionByName(ends, allowMissingColumns=True).groupBy("product_id", "start").agg(
        F.max(F.when(F.col("side") == "out", piece)).alias("sent"), F.max(F.when(F.col("side") == "in", piece)).alias("received"))
    starts = stage(starts, "transfer_starts")
    longest = starts.groupBy("product_id").agg(F.max("start").alias("longest"))
    block = F.floor(F.coalesce(F.try_divide(F.col("start").cast("double"), F.col("longest").cast("double")), F.lit(0.0)) * MATCH_BLOCKS)
    line = carry_forward(starts.join(longest, "product_id"), ["product_id"], ["start"], ["sent", "received"], block)
    still = {name: F.when(F.col(f"{name}.end") > F.col("start"), F.col(name)) for name in ("sent", "received")}
    line = line.withColumns(still).where("sent is not null or received is not null")
    return line.select("product_id", F.col("sent.transaction_id").alias("out_id"), F.col("received.transaction_id").alias("in_id"),
                       (F.least("sent.end", "received.end") - F.col("start")).cast("decimal(22,3)").alias("quantity"))


def transfer_matching_job(spark: SparkSession, root: str) -> DataFrame:
    moves = Tables(spark, root).inventory_transaction.where("transaction_type in ('transfer_out', 'transfer_in')")
    return transfer_matching(distinct_by(moves.select("transaction_id", "product_id", "transaction_type", "transaction_time", "quantity"), "transaction_id"))


def transfer_posting(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger movements of approved transfers, and the shipped items whose sender is their receiver.

    Goods leave with the planned quantity when shipped and arrive with the actual
    one when received, so what is on its way has only its first movement."""
    shipped = items.where("approval_status = 'approved' and shipped_at is not null")
    apart = F.col("from_warehouse_id") != F.col("to_warehouse_id")
    movement = lambda kind, warehouse, at, quantity: F.struct(
        F.lit(kind).alias("transaction_type"), F.col(warehouse).alias("warehouse_id"), F.col(at).alias("transaction_time"),
        quantity.cast("decimal(12,3)").alias("quantity"))
    both = F.array(movement("transfer_out", "from_warehouse_id", "shipped_at", -F.col("planned_quantity")),
                   movement("transfer_in", "to_warehouse_id", "received_at", F.coalesce("actual_quantity", "planned_quantity")))
    rows = shipped.where(apart).select("transfer_item_id", "product_id", "unit_cost", "batch_number", F.explode(both).alias("m"))
    posted = rows.where("m.transaction_time is not null").select(
        "transfer_item_id", "m.transaction_type", "m.warehouse_id", "product_id", "m.transaction_time", "m.quantity", "unit_cost", "batch_number")
    return posted, shipped.where(~apart)


def transfer_posting_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the movements and the quarantined items; returns the movements."""
    posted, same_side = transfer_posting(Tables(spark, root).stock_transfer_item)
    same_side.write.mode("error").parquet(new_output_path(spark, "transfer_quarantine"))
    return stage(posted, "transfer_movements")


def batch_trace(receipts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Every warehouse that a delivered batch reached, with its first arrival there.

    An earlier arrival can take any transfer that a later one can, so only the
    earliest per warehouse is followed.  Each round moves on the arrivals that the
    round before brought or made earlier, until none is left; there are as many
    rounds as the longest chain of transfers has steps."""
    batch = ["product_id", "batch_number"]
    moves = transfers.where("approval_status = 'approved' and shipped_at <= received_at and batch_number is not null").select(
        *batch, F.col("from_warehouse_id").alias("warehouse_id"), "to_warehouse_id", "shipped_at", "received_at")
    reached = receipts.where("batch_number is not null").groupBy(*batch, "warehouse_id").agg(F.min("received_at").alias("first_arrival"))
    reached = stage(reached.withColumns({"by_receipt": F.lit(True), "is_new": F.lit(True)}), "batch_trace")
    while not reached.where("is_new").isEmpty():
        onward = reached.where("is_new").join(moves, [*batch, "warehouse_id"]).where("first_arrival <= shipped_at")
        arrivals = onward.groupBy(*batch, F.col("to_warehouse_id").alias("warehouse_id")).agg(F.min("received_at").alias("arrival"))
        known = reached.drop("is_new").unionByName(arrivals, allowMissingColumns=True)
        merged = known.groupBy(*batch, "warehouse_id").agg(
            F.min("first_arrival").alias("before"), F.min("arrival").alias("arrival"), F.max("by_receipt").alias("by_receipt"))
        sooner = F.col("arrival").isNotNull() & F.coalesce(F.col("arrival") < F.col("before"), F.lit(True))
        reached = stage(merged.select(*batch, "warehouse_id", F.least("before", "arrival").alias("first_arrival"),
                                      F.coalesce("by_receipt", F.lit(False)).alias("by_receipt"), sooner.alias("is_new")), "batch_trace")
    return reached.drop("is_new")


def batch_trace_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return batch_trace(t.goods_receipt_item, t.stock_transfer_item)


# --------------------------------------------------------------------------
# reference SQL (DuckDB)

# Pieces of both sides joined wherever they overlap, and what lies beyond the other side.
TRANSFER_MATCHING_SQL = """
WITH pieces AS (
    SELECT product_id, transaction_id, transaction_type, CAST(sum(abs(quantity)) OVER w AS DECIMAL(22,3)) AS until, until - abs(quantity) AS since
    FROM (SELECT DISTINCT * FROM inventory_transaction)
    WHERE (transaction_type = 'transfer_out' AND quantity < 0) OR (transaction_type = 'transfer_in' AND quantity > 0)
    WINDOW w AS (PARTITION BY product_id, transaction_type ORDER BY transaction_time, transaction_id ROWS UNBOUNDED PRECEDING)
),
sides AS (SELECT product_id, coalesce(max(until) FILTER (WHERE transaction_type = 'transfer_out'), 0) AS sent,
                 coalesce(max(until) FILTER (WHERE transaction_type = 'transfer_in'), 0) AS received FROM pieces GROUP BY ALL)
SELECT o.product_id, o.transaction_id AS out_id, i.transaction_id AS in_id, CAST(least(o.until, i.until) - greatest(o.since, i.since) AS DECIMAL(22,3)) AS quantity
FROM pieces o JOIN pieces i ON i.product_id = o.product_id AND i.since < o.until AND o.since < i.until
WHERE o.transaction_type = 'transfer_out' AND i.transaction_type = 'transfer_in'
UNION ALL
SELECT p.product_id, CASE WHEN transaction_type = 'transfer_out' THEN transaction_id END, CASE WHEN transaction_type = 'transfer_in' THEN transaction_id END,
       CAST(until - greatest(since, least(sent, received)) AS DECIMAL(22,3))
FROM pieces p JOIN sides s ON s.product_id = p.product_id WHERE until > least(sent, received)
"""

TRANSFER_POSTING_SQL = """
WITH items AS (SELECT * FROM stock_transfer_item WHERE approval_status = 'approved' AND shipped_at IS NOT NULL AND from_warehouse_id <> to_warehouse_id)
SELECT transfer_item_id, 'transfer_out' AS transaction_type, from_warehouse_id AS warehouse_id, product_id, shipped_at AS transaction_time,
       -planned_quantity AS quantity, unit_cost, batch_number FROM items
UNION ALL
SELECT transfer_item_id, 'transfer_in', to_warehouse_id, product_id, received_at, coalesce(actual_quantity, planned_quantity), unit_cost, batch_number
FROM items WHERE received_at IS NOT NULL
"""

# Every arrival is followed, not only the first of each warehouse.
BATCH_TRACE_SQL = """
WITH RECURSIVE arrivals AS (
    SELECT product_id, batch_number, warehouse_id, received_at AS arrival, true AS by_receipt FROM goods_receipt_item WHERE batch_number IS NOT NULL
    UNION
    SELECT m.product_id, m.batch_number, m.to_warehouse_id, m.received_at, false
    FROM arrivals a JOIN stock_transfer_item m ON m.product_id = a.product_id AND m.batch_number = a.batch_number AND m.from_warehouse_id = a.warehouse_id
    WHERE m.approval_status = 'approved' AND m.shipped_at >= a.arrival AND m.received_at >= m.shipped_at
)
SELECT product_id, batch_number, warehouse_id, min(arrival) AS first_arrival, bool_or(by_receipt) AS by_receipt FROM arrivals GROUP BY ALL
"""
