"""Structured Streaming twins of the batch jobs.

Each job reads its table as a stream and merges every micro-batch by key into
a partitioned table.  Copies of a row share its key, so they merge into one
row whenever they arrive, and no row is ever dropped for coming late.  Merging
is idempotent: a restart from the checkpoint neither loses nor repeats rows.
The final tables equal the batch jobs over the same rows, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.functions import rules as R
from mensa.operators.stage import read_partitions, touched_partitions
from mensa.plans.inventory import ITEM_KEYS, balances_of_hours, hour_summaries
from mensa.plans.orders import enrich_lines, line_amounts
from mensa.plans.prices import PriceViews
from mensa.plans.recipes import current_recipe_of, unit_cost_table
from mensa.session import new_output_path
from mensa.sources.tables import Tables
from mensa.streaming.sinks import ChangeSink, UpsertSink, new_checkpoint, read_stream, run_to_end

# Movements recorded more than this after they happened are late.
LEDGER_LATENESS_HOURS = 24
# Orders whose ids share a partition; new orders touch only the last ones.
ORDERS_PER_PARTITION = 1_000_000


def id_range(col: str, size: int = ORDERS_PER_PARTITION) -> Column:
    """Number of the id range a row falls into, used to partition order tables."""
    return F.coalesce(F.floor(F.col(col) / size).cast("bigint"), F.lit(-1))


def month_of(col: str) -> Column:
    """Month of a time, used as partition; rows without one share a partition of their own."""
    return F.coalesce(F.trunc(F.to_date(F.col(col)), "month"), F.lit("1900-01-01").cast("date"))


def bucket(col: str, buckets: int):
    """Stable hash bucket of a key, used to partition keyed tables."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


# --------------------------------------------------------------------------
# line costing


def stream_sales_cost(lines: DataFrame, product: DataFrame, recipe_of: DataFrame, unit_cost: DataFrame,
                      sink_path: str, checkpoint: str) -> UpsertSink:
    """Costs of every order line.  Copies of a line share their export time, so a batch reads only the months it holds."""
    costed = enrich_lines(line_amounts(lines, product), recipe_of, unit_cost)
    out = costed.select("order_item_id", "product_id", "theoretical_cost", "standard_cost_rate", "actual_cost_rate", "exported_at")
    sink = UpsertSink(sink_path, ["order_item_id"], ["exported_at"], month_of("exported_at"))
    run_to_end(out.writeStream.foreachBatch(sink), checkpoint)
    return sink


# --------------------------------------------------------------------------
# latest order versions and hourly KPIs


def stream_dedup_upsert(orders: DataFrame, sink_path: str, checkpoint: str) -> UpsertSink:
    sink = UpsertSink(sink_path, ["order_id"], ["exported_at"], id_range("order_id"))
    run_to_end(orders.writeStream.foreachBatch(sink), checkpoint)
    return sink


def hourly_counts(latest: DataFrame) -> DataFrame:
    """Completed orders and their guests per store and hour, also for hours without a completed order."""
    done = R.is_completed(F.col("order_status"))
    hour = F.date_trunc("hour", "order_datetime").cast("timestamp_ntz")
    return latest.groupBy("store_id", hour.alias("window_start")).agg(
        F.countDistinct(F.when(done, F.col("order_id"))).cast("double").alias("order_count"),
        F.sum(F.when(done, F.col("guest_count"))).cast("bigint").alias("guest_count"))


def hourly_kpis(latest: DataFrame) -> DataFrame:
    return hourly_counts(latest).where("order_count > 0")


class HourlyKpiSink(ChangeSink):
    """Hourly KPIs over the newest order versions; a new version replaces the share of the one before it.

    Orders are partitioned by the month they were placed in."""

    def __init__(self, orders_path: str, kpi_path: str):
        done = R.is_completed(F.col("order_status"))
        guests = F.when(done, F.col("guest_count"))
        super().__init__(
            orders_path, kpi_path, ["order_id"], ["exported_at"], month_of("order_datetime"),
            {"store_id": F.col("store_id"), "window_start": F.date_trunc("hour", "order_datetime").cast("timestamp_ntz")},
            {"orders": F.when(done, 1).otherwise(0), "guests": F.coalesce(guests, F.lit(0)), "counted": F.when(guests.isNotNull(), 1).otherwise(0)})

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_sums(spark).where("orders > 0").select(
            "store_id", "window_start", F.col("orders").cast("double").alias("order_count"),
            F.when(F.col("counted") > 0, F.col("guests")).cast("bigint").alias("guest_count"))


def stream_store_kpi(orders: DataFrame, orders_path: str, kpi_path: str, checkpoint: str) -> HourlyKpiSink:
    """Hourly completed-order KPIs per store over the latest order versions.

    Orders count whenever they arrive.  A changed status or guest count replaces
    the earlier version's share, so a batch reads only the orders of the
    months it holds and no KPI is computed anew.  The count of orders is exact.
    """
    sink = HourlyKpiSink(orders_path, kpi_path)
    run_to_end(orders.writeStream.foreachBatch(sink), checkpoint)
    return sink


# --------------------------------------------------------------------------
# order totals


class OrderTotalsSink:
    """Upsert distinct lines (partitioned by ranges of orders), then recompute
    the totals of the touched ranges."""

    def __init__(self, lines_path: str, totals_path: str):
        self.lines = UpsertSink(lines_path, ["order_item_id"], ["exported_at"], id_range("order_id"))
        self.totals_path = totals_path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        self.lines(batch, epoch_id)
        rows = batch.withColumn("_part", self.lines.partition)
        lines = read_partitions(spark, self.lines.path, rows.schema, touched_partitions(rows))
        totals = lines.groupBy("_part", "order_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("line_count"),
            F.sum("line_subtotal").cast("decimal(20,2)").alias("subtotal_amount"),
            F.sum("line_discount").cast("decimal(20,2)").alias("discount_amount"),
            F.sum("line_total").cast("decimal(20,2)").alias("final_amount"))
        (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_part").parquet(self.totals_path))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.totals_path).drop("_part")


def stream_order_totals(lines: DataFrame, product: DataFrame, lines_path: str, totals_path: str,
                        checkpoint: str) -> OrderTotalsSink:
    known = line_amounts(lines, product).select(
        "order_item_id", "order_id", "exported_at", "line_subtotal", "line_discount", "line_total")
    sink = OrderTotalsSink(lines_path, totals_path)
    run_to_end(known.writeStream.foreachBatch(sink), checkpoint)
    return sink


# --------------------------------------------------------------------------
# price alerts


def stream_price_alerts(prices: DataFrame, views: PriceViews, sink_path: str, checkpoint: str) -> UpsertSink:
    alerts = views.derived(prices).where(F.col("variance_level").isin(*R.ANOMALY_LEVELS)).select(
        "price_id", "store_id", "sku_id", "variance_rate", "variance_level",
        R.severity(F.col("variance_level")).cast("int").alias("severity"), "recorded_at")
    sink = UpsertSink(sink_path, ["price_id"], ["recorded_at"], month_of("recorded_at"))
    run_to_end(alerts.writeStream.foreachBatch(sink), checkpoint)
    return sink


# --------------------------------------------------------------------------
# stock balance with moving-average cost


class BalanceSink:
    """Keep stock and average cost of every item current from summaries of its hours.

    Movements lie in tables partitioned by month, late ones apart.  A batch
    reads the months it holds and sums up their hours anew (``hour_summaries``).
    The balances of the items it touches then follow from their summaries alone,
    whatever the order in which files arrive.
    """

    def __init__(self, balances_path: str, quarantine_path: str, buckets: int):
        month = month_of("transaction_time")
        self.moves = UpsertSink(f"{balances_path}-movements", ["transaction_id"], ["recorded_at"], month)
        self.late = UpsertSink(quarantine_path, ["transaction_id"], ["recorded_at"], month)
        self.hours_path = f"{balances_path}-hours"
        self.balances = UpsertSink(balances_path, list(ITEM_KEYS), ["version"], F.pmod(F.xxhash64(*ITEM_KEYS), F.lit(buckets)).cast("int"))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        is_late = F.col("recorded_at") > F.col("transaction_time") + F.expr(f"INTERVAL {LEDGER_LATENESS_HOURS} HOURS")
        is_late = F.coalesce(is_late, F.lit(False))
        self.moves(batch.where(~is_late), epoch_id)
        self.late(batch.where(is_late), epoch_id)
        rows = batch.withColumn("_part", self.moves.partition)
        months = touched_partitions(rows)
        stored = lambda sink, late: read_partitions(spark, sink.path, rows.schema, months).withColumn("is_late", F.lit(late))
        hours = hour_summaries(stored(self.moves, False).unionByName(stored(self.late, True)), "_part")
        (hours.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(self.hours_path))
        items = batch.select(*ITEM_KEYS).distinct()
        touched = spark.read.schema(hours.schema).parquet(self.hours_path).join(items, list(ITEM_KEYS), "left_semi")
        self.balances(balances_of_hours(touched).withColumn("version", F.lit(epoch_id).cast("bigint")), epoch_id)


def stream_inventory(ledger: DataFrame, balances_path: str, quarantine_path: str, checkpoint: str,
                     buckets: int = 16) -> tuple[UpsertSink, UpsertSink]:
    """Per (warehouse, product) stock and moving-average cost from the
    ledger stream, batches ignored.

    Movements recorded more than 24 hours after they happened are late: they
    are counted and kept in a quarantine table, never posted.  That depends
    on the movement alone, not on when its file arrives.
    """
    sink = BalanceSink(balances_path, quarantine_path, buckets)
    run_to_end(ledger.writeStream.foreachBatch(sink), checkpoint)
    return sink.balances, sink.late


# --------------------------------------------------------------------------
# jobs over a data folder


def stream_sales_cost_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sink = stream_sales_cost(read_stream(spark, t.path("sales_order_item")), t.dim("product"),
                             t.dim("product", current_recipe_of(t.recipe_line)), unit_cost_table(t),
                             new_output_path(spark, "stream_sales_cost"), new_checkpoint(spark, "sales_cost"))
    return sink.read(spark).drop("exported_at")


def stream_dedup_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sink = stream_dedup_upsert(read_stream(spark, t.path("sales_order")),
                               new_output_path(spark, "stream_latest_orders"), new_checkpoint(spark, "dedup"))
    return sink.read(spark).select("order_id", "store_id", "order_status", "guest_count", "exported_at")


def stream_store_kpi_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sink = stream_store_kpi(read_stream(spark, t.path("sales_order")),
                            new_output_path(spark, "stream_orders_by_day"), new_output_path(spark, "stream_store_kpi"),
                            new_checkpoint(spark, "store_kpi"))
    return sink.read(spark).select("store_id", "window_start", "order_count", "guest_count")


def stream_order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sink = stream_order_totals(read_stream(spark, t.path("sales_order_item")), t.dim("product"),
                               new_output_path(spark, "stream_order_lines"),
                               new_output_path(spark, "stream_order_totals"), new_checkpoint(spark, "order_totals"))
    return sink.read(spark).select("order_id", "line_count", "subtotal_amount", "discount_amount", "final_amount")


def stream_price_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sink = stream_price_alerts(read_stream(spark, t.path("store_purchase_price")), PriceViews(t),
                               new_output_path(spark, "stream_price_alerts"), new_checkpoint(spark, "price_alerts"))
    return sink.read(spark).drop("recorded_at")


def stream_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sink, _ = stream_inventory(read_stream(spark, t.path("inventory_transaction")),
                               new_output_path(spark, "stream_inventory"),
                               new_output_path(spark, "stream_inventory_late"), new_checkpoint(spark, "inventory"))
    return sink.read(spark).select("warehouse_id", "product_id",
                                   F.col("on_hand").cast("decimal(22,3)").alias("on_hand"), "avg_cost",
                                   "late_count")


# --------------------------------------------------------------------------
# reference SQL (DuckDB) over the whole tables: what each stream's final table holds

STREAM_DEDUP_UPSERT_SQL = """
SELECT DISTINCT order_id, store_id, order_status, guest_count, exported_at FROM sales_order
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
"""

STREAM_ORDER_TOTALS_SQL = """
WITH items AS (SELECT DISTINCT * FROM sales_order_item),
lines AS (
    SELECT i.order_id, CAST(round(i.quantity * i.unit_price, 2) AS DECIMAL(20,2)) AS line_subtotal,
           CAST(round(round(i.quantity * i.unit_price, 2) * COALESCE(i.discount_rate, 0), 2) AS DECIMAL(20,2))
               AS line_discount,
           CAST(round(i.quantity * i.actual_price, 2) AS DECIMAL(20,2)) AS line_total
    FROM items i JOIN product p ON p.product_code = i.product_code
)
SELECT order_id, count(*) AS line_count, CAST(sum(line_subtotal) AS DECIMAL(20,2)) AS subtotal_amount,
       CAST(sum(line_discount) AS DECIMAL(20,2)) AS discount_amount, CAST(sum(line_total) AS DECIMAL(20,2)) AS final_amount
FROM lines GROUP BY order_id
"""

STREAM_STORE_KPI_SQL = """
SELECT store_id, date_trunc('hour', order_datetime) AS window_start, CAST(count(DISTINCT order_id) AS DOUBLE) AS order_count,
       sum(guest_count) AS guest_count
FROM (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1)
WHERE lower(trim(order_status)) = 'completed'
GROUP BY ALL
"""

# Stock and moving-average cost per (warehouse, product) over movements that
# were not late, folded in order; late movements are only counted.
STREAM_INVENTORY_SQL = """
WITH RECURSIVE rows AS (
    SELECT DISTINCT *, recorded_at > transaction_time + INTERVAL 24 HOURS AS is_late FROM inventory_transaction
),
moves AS (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY transaction_time, transaction_id) AS rn
    FROM rows WHERE NOT is_late
),
fold(warehouse_id, product_id, rn, on_hand, avg_cost) AS (
    SELECT warehouse_id, product_id, rn, CAST(quantity AS DOUBLE), CAST(unit_cost AS DOUBLE) FROM moves WHERE rn = 1
    UNION ALL
    SELECT f.warehouse_id, f.product_id, m.rn, f.on_hand + CAST(m.quantity AS DOUBLE),
           CASE WHEN m.quantity > 0 AND m.unit_cost IS NOT NULL THEN
                CASE WHEN f.on_hand + CAST(m.quantity AS DOUBLE) = 0 THEN NULL
                     ELSE (f.on_hand * COALESCE(f.avg_cost, 0) + CAST(m.quantity AS DOUBLE) * CAST(m.unit_cost AS DOUBLE))
                          / (f.on_hand + CAST(m.quantity AS DOUBLE)) END
                ELSE f.avg_cost END
    FROM fold f JOIN moves m ON m.warehouse_id = f.warehouse_id AND m.product_id = f.product_id AND m.rn = f.rn + 1
),
final AS (SELECT * FROM fold QUALIFY rn = max(rn) OVER (PARTITION BY warehouse_id, product_id)),
keys AS (
    SELECT warehouse_id, product_id, count(DISTINCT transaction_id) FILTER (WHERE is_late) AS late_count
    FROM rows GROUP BY ALL
)
SELECT k.warehouse_id, k.product_id, CAST(COALESCE(f.on_hand, 0) AS DECIMAL(22,3)) AS on_hand, f.avg_cost, k.late_count
FROM keys k LEFT JOIN final f ON f.warehouse_id = k.warehouse_id AND f.product_id = k.product_id
"""
