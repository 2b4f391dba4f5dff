"""Stock ledger: balances, moving-average cost and movement views.

Running balances and the moving-average fold are order-dependent per
(warehouse, product[, batch]).  A hot product can hold a large share of all
movements, so both are computed with the two-level block scan of
``mensa.operators.scan`` (blocks are calendar days of the movement time)
rather than one window per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mensa.operators.dedup import distinct_by
from mensa.operators.scan import affine_map, block_names, compose_array, compose_in_order, running_sum
from mensa.operators.stage import stage
from mensa.session import new_output_path
from mensa.sources.tables import Tables

BATCH_KEYS = ("warehouse_id", "product_id", "batch_number")
ITEM_KEYS = ("warehouse_id", "product_id")
ORDER = ("transaction_time", "transaction_id")


def ledger(inventory_transaction: DataFrame) -> DataFrame:
    """Distinct movements (repeated transaction ids are copies)."""
    return distinct_by(inventory_transaction, "transaction_id")


def time_blocks():
    """Blocks of the ledger scan: calendar days of the movement time, cut
    into minutes, so one task holds at most one minute of one key."""
    return [F.to_date("transaction_time"), F.date_trunc("minute", "transaction_time")]


def with_balance(moves: DataFrame, keys=BATCH_KEYS, copies_of: str | None = None,
                 stage_rows: bool = True) -> DataFrame:
    """Movements with ``on_hand_after``, the running stock of their key.
    ``copies_of="transaction_id"`` drops repeated movements on the way; with
    ``stage_rows`` false the caller stages the result itself."""
    return running_sum(moves, keys, ORDER, "quantity", time_blocks(), "on_hand_after", copies_of=copies_of,
                       stage_rows=stage_rows)


def negative_movements(moves: DataFrame, copies_of: str | None = None) -> DataFrame:
    """Movements after which the (warehouse, product, batch) stock is negative."""
    return negatives_of(with_balance(moves, BATCH_KEYS, copies_of))


def negatives_of(balanced: DataFrame) -> DataFrame:
    rows = balanced.where(F.col("on_hand_after") < 0)
    return rows.select("transaction_id", "warehouse_id", "product_id", "batch_number", "transaction_time",
                       F.col("on_hand_after").cast("decimal(22,3)").alias("on_hand_after"))


def ledger_before_after(moves: DataFrame, copies_of: str | None = None) -> DataFrame:
    rows = with_balance(moves, ITEM_KEYS, copies_of)
    after = F.col("on_hand_after").cast("decimal(22,3)")
    return rows.select("transaction_id", "warehouse_id", "product_id", "quantity",
                       (after - F.col("quantity")).cast("decimal(22,3)").alias("quantity_before"),
                       after.alias("quantity_after"))


def ledger_recent(moves: DataFrame, k: int = 20) -> DataFrame:
    """The k newest movements per (warehouse, product); ``moves`` may still
    hold copies of a transaction (rows with its id repeated exactly).

    Copies share their ordering values, so a dense rank over (time, id)
    gives them one rank and ``dense_rank <= k`` keeps exactly the k newest
    transactions with their copies.  Spark applies that rank filter per
    partition before the shuffle, so a hot key sends only its top k of each
    partition, and the copies are removed from that small result rather
    than from the whole ledger."""
    order = [F.col("transaction_time").desc(), F.col("transaction_id").desc()]
    w = Window.partitionBy(*ITEM_KEYS).orderBy(*order)
    cols = ("warehouse_id", "product_id", "transaction_id", "transaction_type", "transaction_time", "quantity")
    top = moves.select(*cols).withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k)
    return distinct_by(top, "transaction_id").select(
        "warehouse_id", "product_id", F.col("rank").cast("int"), "transaction_id", "transaction_type",
        "transaction_time", "quantity")


def expiry_alerts(moves: DataFrame, as_of: str, horizon_days: int = 7) -> DataFrame:
    day = F.lit(as_of).cast("date")
    batches = moves.where(F.col("batch_number").isNotNull()).groupBy(*BATCH_KEYS).agg(
        F.sum("quantity").cast("decimal(22,3)").alias("on_hand"),
        F.min(F.when(F.col("quantity") > 0, F.col("expiry_date"))).alias("expiry_date"))
    due = batches.where((F.col("on_hand") > 0) & F.col("expiry_date").isNotNull()
                        & (F.col("expiry_date") < F.date_add(day, horizon_days + 1)))
    return due.select(*BATCH_KEYS, "on_hand", "expiry_date",
                      F.datediff("expiry_date", day).cast("int").alias("days_left"),
                      F.when(F.col("expiry_date") < day, "expired").otherwise("expiring").alias("status"))


def transfer_legs(transfers: DataFrame, items: DataFrame) -> DataFrame:
    """Ledger movements of stock transfers: each transfer item becomes an
    issue at the sending warehouse (``transfer_out``, negative quantity) and
    a receipt at the receiving one (``transfer_in``, positive quantity, at
    the item's unit cost).  ``transfers``: transfer_id, from_warehouse_id,
    to_warehouse_id, transfer_time; ``items``: transfer_id, product_id,
    quantity, unit_cost, batch_number."""
    rows = items.join(transfers, "transfer_id")
    legs = F.explode(F.array(
        F.struct(F.col("from_warehouse_id").alias("warehouse_id"), F.lit("transfer_out").alias("transaction_type"),
                 (-F.col("quantity")).alias("quantity"), F.lit(None).cast("decimal(10,4)").alias("unit_cost")),
        F.struct(F.col("to_warehouse_id").alias("warehouse_id"), F.lit("transfer_in").alias("transaction_type"),
                 F.col("quantity").alias("quantity"), F.col("unit_cost").cast("decimal(10,4)").alias("unit_cost")),
    ))
    return rows.select("transfer_id", "product_id", "batch_number", F.col("transfer_time").alias("transaction_time"),
                       legs.alias("leg")).select(
        "transfer_id", "leg.warehouse_id", "product_id", "leg.transaction_type", "transaction_time",
        "leg.quantity", "leg.unit_cost", "batch_number")


def moving_average_maps(rows: DataFrame) -> DataFrame:
    """Per movement, its effect on the average cost as a map v -> a*v + b.

    The first movement of a key sets the average to its unit cost; a receipt
    (quantity > 0 with a unit cost) blends it in,
    (on_hand x avg + qty x cost) / (on_hand + qty), unknown when the new stock
    is 0; every other movement leaves the average unchanged.
    """
    first = (F.col("_rows_before") == 0) & (F.col("_block_rank") == 1)
    q = F.col("quantity").cast("double")
    after = F.col("on_hand_after").cast("double")
    before = after - q
    receipt = (F.col("quantity") > 0) & F.col("unit_cost").isNotNull()
    cost = F.col("unit_cost").cast("double")
    blended = receipt & (after != 0)
    return rows.withColumns({
        "_first": first,
        "_a": F.when(first, 0.0).when(blended, before / after).when(receipt, 0.0).otherwise(1.0),
        "_b": F.when(first, F.coalesce(cost, F.lit(0.0))).when(blended, q * cost / after).otherwise(0.0),
        "_n": F.when(first, F.col("unit_cost").isNull()).when(receipt, after == 0).otherwise(False),
        "_t": first | receipt,
    })


def post_ledger(moves: DataFrame, keys=BATCH_KEYS, copies_of: str | None = None) -> DataFrame:
    """Balance per key with moving-average cost, last purchase price, last
    movement time and whether stock was ever negative.

    One aggregation per (key, day, minute) composes that minute's
    average-cost maps and sums it; the minute results are composed per
    (key, day) and the day results per key, each in time order.  A group
    never holds more than one key-minute of movements, the minutes of one
    key-day, or one summary per day of a key."""
    return post_balances(with_balance(moves, keys, copies_of), keys)


def post_balances(balanced: DataFrame, keys=BATCH_KEYS) -> DataFrame:
    """``post_ledger`` over movements that already carry their running balance."""
    keys = list(keys)
    blocks = block_names(len(time_blocks()))
    rows = moving_average_maps(balanced)
    order = F.struct(*[F.col(c) for c in ORDER])
    priced = F.col("_first") | (F.col("transaction_type") == "purchase")
    summary = rows.groupBy(*keys, *blocks).agg(
        compose_in_order(affine_map(F.col("_a"), F.col("_b"), F.col("_n"), F.col("_t")), order).alias("_m"),
        F.sum("quantity").alias("_q"),
        F.max_by(F.when(priced, F.struct(F.col("unit_cost").alias("c"))), F.when(priced, order)).alias("_lpp"),
        F.max(F.when(priced, order)).alias("_lpp_at"),
        F.max("transaction_time").alias("_last"),
        F.min("on_hand_after").alias("_low"))
    for i in range(len(blocks) - 1, -1, -1):
        summary = summary.groupBy(*keys, *blocks[:i]).agg(
            compose_in_order(F.col("_m"), F.col(blocks[i])).alias("_m"),
            F.sum("_q").alias("_q"),
            F.max_by("_lpp", "_lpp_at").alias("_lpp"),
            F.max("_lpp_at").alias("_lpp_at"),
            F.max("_last").alias("_last"),
            F.min("_low").alias("_low"))
    return summary.select(*keys, F.col("_q").cast("decimal(22,3)").alias("on_hand"),
                          F.when(~F.col("_m.n"), F.col("_m.b")).alias("avg_cost"),
                          F.col("_lpp")["c"].alias("last_purchase_price"),
                          F.col("_last").alias("last_movement"), (F.col("_low") < 0).alias("ever_negative"))


def hour_summaries(moves: DataFrame, *also: str) -> DataFrame:
    """What each hour does to the stock of a (warehouse, product): ``net`` quantity, its first
    movement, its priced receipts, and how many movements are late (``is_late``; only counted).

    How a receipt moves the average cost depends on the stock before it, so the
    receipts are kept, with the hour's own running stock: from these an hour can be
    folded after any opening stock.  ``also`` names columns that follow the time."""
    keys = [*ITEM_KEYS, *also, "hour"]
    order = F.struct(*ORDER)
    in_time = Window.partitionBy(*keys, "is_late").orderBy(*ORDER)
    q, cost = F.col("quantity").cast("double"), F.col("unit_cost").cast("double")
    rows = moves.withColumn("hour", F.date_trunc("hour", "transaction_time").cast("timestamp_ntz"))
    rows = rows.withColumn("_after", F.sum("quantity").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("double"))
    rows = rows.withColumn("_first", F.row_number().over(in_time) == 1)
    on_time, receipt = ~F.col("is_late"), (F.col("quantity") > 0) & F.col("unit_cost").isNotNull()
    step = F.struct(order.alias("at"), F.col("_after").alias("after"), q.alias("quantity"), cost.alias("cost"), F.col("_first").alias("is_first"))
    return rows.groupBy(*keys).agg(
        F.sum(F.when(on_time, F.col("quantity"))).cast("decimal(22,3)").alias("net"),
        F.max(F.when(on_time & F.col("_first"), F.struct(cost.alias("cost")))).alias("first"),
        F.array_sort(F.collect_list(F.when(on_time & receipt, step))).alias("receipts"),
        F.count_if("is_late").cast("bigint").alias("late_count"))


def balances_of_hours(hours: DataFrame) -> DataFrame:
    """Stock, moving-average cost and late movements per (warehouse, product) from all its ``hour_summaries``.

    Equals ``post_ledger`` over the movements themselves."""
    before = Window.partitionBy(*ITEM_KEYS).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    rows = hours.withColumn("_opening", F.coalesce(F.sum("net").over(before), F.lit(0)).cast("double"))
    rows = rows.withColumn("_opens", F.col("first").isNotNull() & (F.coalesce(F.count("first").over(before), F.lit(0)) == 0))
    nothing = F.lit(0.0)
    opening = F.filter(F.array(affine_map(nothing, F.coalesce(F.col("first.cost"), nothing), F.col("first.cost").isNull(), F.col("_opens"))), lambda m: m["t"])

    def blend(step):
        after = F.col("_opening") + step["after"]
        # Binary sums of thousandths may miss an exact zero.
        empty = F.abs(after) < 0.0005
        return affine_map(F.when(empty, 0.0).otherwise((after - step["quantity"]) / F.when(~empty, after)),
                          F.when(empty, 0.0).otherwise(step["quantity"] * step["cost"] / F.when(~empty, after)), empty, ~(F.col("_opens") & step["is_first"]))

    rows = rows.withColumn("_map", compose_array(F.concat(opening, F.transform("receipts", blend))))
    total = rows.groupBy(*ITEM_KEYS).agg(compose_in_order(F.col("_map"), F.col("hour")).alias("_m"),
                                         F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(22,3)").alias("on_hand"), F.sum("late_count").alias("late_count"))
    known = F.col("_m.t") & ~F.col("_m.n")
    return total.select(*ITEM_KEYS, "on_hand", F.when(known, F.col("_m.b")).alias("avg_cost"), "late_count")


# --------------------------------------------------------------------------
# jobs over a data folder


def inventory_ledger_post_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the balance table and the quarantine of movements that drive
    stock negative; returns the balances."""
    balanced = stage(with_balance(Tables(spark, root).inventory_transaction, BATCH_KEYS, "transaction_id",
                                  stage_rows=False), "ledger_balance")
    path = new_output_path(spark, "inventory_balance")
    post_balances(balanced).write.mode("error").parquet(path)
    negatives_of(balanced).write.mode("error").parquet(new_output_path(spark, "inventory_negative"))
    return spark.read.parquet(path)


def negative_stock_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the violating movements to a quarantine table and returns them."""
    path = new_output_path(spark, "inventory_negative")
    negative_movements(Tables(spark, root).inventory_transaction, "transaction_id").write.mode("error").parquet(path)
    return spark.read.parquet(path)


def ledger_before_after_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger_before_after(Tables(spark, root).inventory_transaction, "transaction_id")


def ledger_recent_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger_recent(Tables(spark, root).inventory_transaction)


def expiry_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    moves = Tables(spark, root).inventory_transaction.select("transaction_id", *BATCH_KEYS, "quantity", "expiry_date")
    return expiry_alerts(ledger(moves), "2025-12-31")


MOVEMENT_COLUMNS = ("transaction_id", *ITEM_KEYS, "transaction_type", "transaction_time", "quantity")


def stock_alerts(moves: DataFrame, as_of: str) -> DataFrame:
    """Stock out of bounds per (warehouse, product) on a date; the first alert that applies.

    The limits follow the consumption of the last four weeks: one week's use is
    the minimum, two the reorder point and eight the maximum.  Without any
    consumption only negative stock is reported."""
    day = F.lit(as_of).cast("date")
    used = F.when((F.col("transaction_type") == "consume") & (F.to_date("transaction_time") > F.date_sub(day, 28)), -F.col("quantity"))
    stock = moves.where(F.to_date("transaction_time") <= day).groupBy(*ITEM_KEYS).agg(
        F.sum("quantity").cast("decimal(22,3)").alias("on_hand"), F.coalesce(F.sum(used), F.lit(0)).cast("decimal(22,3)").alias("recent_use"))
    on_hand, use = F.col("on_hand"), F.col("recent_use")
    alert = (F.when(use <= 0, F.when(on_hand < 0, "below_minimum"))
             .when(on_hand * 4 < use, "below_minimum").when(on_hand * 2 <= use, "reorder").when(on_hand > use * 2, "above_maximum"))
    return stock.withColumn("alert", alert).where(F.col("alert").isNotNull())


def stock_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_alerts(ledger(Tables(spark, root).inventory_transaction.select(*MOVEMENT_COLUMNS)), "2025-12-31")


# Movement types by column of the monthly statement; all others are "other".
STATEMENT_TYPES = {"purchased": ("purchase",), "transferred": ("transfer_in", "transfer_out"), "consumed": ("consume",), "wasted": ("waste",)}


def stock_movement_report(moves: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Monthly stock statement per (warehouse, product), months without movement included.

    Movements are summed per month first; a month then also stands for the
    quiet ones up to the next, so one window over months gives every balance."""
    first, last = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    month = F.trunc("transaction_time", "month")
    dated = moves.where(month <= last).withColumn("inside", month >= first).withColumn("month", F.greatest(month, first))
    kind, inside = F.col("transaction_type"), F.col("inside")
    known = [t for types in STATEMENT_TYPES.values() for t in types]
    kinds = {name: kind.isin(*types) for name, types in STATEMENT_TYPES.items()} | {"other": ~F.coalesce(kind.isin(*known), F.lit(False))}
    amount = lambda column: F.coalesce(column, F.lit(0)).cast("decimal(22,3)")
    monthly = dated.groupBy(*ITEM_KEYS, "month").agg(
        F.sum("quantity").alias("total"), amount(F.sum(F.when(inside, F.col("quantity")))).alias("moved"),
        *[amount(F.sum(F.when(inside & which, F.col("quantity")))).alias(name) for name, which in kinds.items()])
    in_order = Window.partitionBy(*ITEM_KEYS).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), last)
    rows = monthly.select("*", amount(F.sum("total").over(in_order)).alias("closing"), until.alias("until"))
    rows = rows.select("*", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("shown"))
    own = F.col("shown") == F.col("month")
    return rows.select(*ITEM_KEYS, F.col("shown").alias("month"), amount(F.col("closing") - F.when(own, F.col("moved")).otherwise(0)).alias("opening"),
                       *[amount(F.when(own, F.col(name))).alias(name) for name in kinds], "closing")


def stock_movement_report_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_movement_report(ledger(Tables(spark, root).inventory_transaction.select(*MOVEMENT_COLUMNS)), "2024-01-01", "2025-12-01")


def stock_ageing(moves: DataFrame, as_of: str) -> DataFrame:
    """The receipts that stock on hand still comes from, with their age and worth; the oldest goods leave first.

    What a receipt keeps follows from the stock and from all receipts after it, whose
    sum is the key's total less the running sum up to this one."""
    day = F.lit(as_of).cast("date")
    until = moves.where(F.to_date("transaction_time") <= day)
    totals = until.groupBy(*ITEM_KEYS).agg(F.sum("quantity").alias("on_hand"), F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))).alias("received"))
    receipts = running_sum(until.where("quantity > 0"), ITEM_KEYS, ORDER, "quantity", time_blocks(), "running")
    rows = receipts.join(totals.where("on_hand > 0"), list(ITEM_KEYS))
    kept = F.least(F.col("quantity"), F.col("on_hand") - (F.col("received") - F.col("running"))).cast("decimal(22,3)")
    return rows.withColumn("remaining_quantity", kept).where("remaining_quantity > 0").select(
        "transaction_id", *ITEM_KEYS, "remaining_quantity", F.datediff(day, "transaction_time").alias("age_days"),
        (F.col("remaining_quantity").cast("double") * F.col("unit_cost").cast("double")).alias("remaining_value"))


def stock_ageing_job(spark: SparkSession, root: str) -> DataFrame:
    moves = Tables(spark, root).inventory_transaction.select("transaction_id", *ITEM_KEYS, "transaction_time", "quantity", "unit_cost")
    return stock_ageing(distinct_by(moves, "transaction_id"), "2025-12-31")


# Receipts counted back from the newest until they cover the stock.
STOCK_AGEING_SQL = """
WITH moves AS (SELECT DISTINCT * FROM inventory_transaction WHERE transaction_time < DATE '2026-01-01'),
stock AS (SELECT warehouse_id, product_id, sum(quantity) AS on_hand FROM moves GROUP BY ALL),
back AS (
    SELECT *, coalesce(sum(quantity) OVER (PARTITION BY warehouse_id, product_id ORDER BY transaction_time DESC, transaction_id DESC
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
    FROM moves WHERE quantity > 0
),
kept AS (SELECT b.*, CAST(least(b.quantity, s.on_hand - b.newer) AS DECIMAL(22,3)) AS remaining_quantity
         FROM back b JOIN stock s ON s.warehouse_id = b.warehouse_id AND s.product_id = b.product_id WHERE s.on_hand > b.newer)
SELECT transaction_id, warehouse_id, product_id, remaining_quantity, CAST(DATE '2025-12-31' - CAST(transaction_time AS DATE) AS INT) AS age_days,
       CAST(remaining_quantity AS DOUBLE) * CAST(unit_cost AS DOUBLE) AS remaining_value
FROM kept
"""

# Stock against limits taken from four weeks of consumption.
STOCK_ALERTS_SQL = """
WITH stock AS (
    SELECT warehouse_id, product_id, sum(quantity) AS on_hand,
           coalesce(-sum(quantity) FILTER (WHERE transaction_type = 'consume' AND transaction_time >= DATE '2025-12-04'), 0) AS recent_use
    FROM (SELECT DISTINCT * FROM inventory_transaction) WHERE transaction_time < DATE '2026-01-01' GROUP BY ALL)
SELECT *, CASE WHEN recent_use <= 0 OR on_hand < recent_use / 4 THEN 'below_minimum'
               WHEN on_hand <= recent_use / 2 THEN 'reorder' ELSE 'above_maximum' END AS alert
FROM stock
WHERE CASE WHEN recent_use <= 0 THEN on_hand < 0 ELSE on_hand <= recent_use / 2 OR on_hand > recent_use * 2 END
"""

# Every month of every pair, with the balances summed anew from the movements.
STOCK_MOVEMENT_REPORT_SQL = """
WITH moves AS (SELECT *, CAST(date_trunc('month', transaction_time) AS DATE) AS m FROM (SELECT DISTINCT * FROM inventory_transaction)),
     months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
     pairs AS (SELECT warehouse_id, product_id, min(m) AS first FROM moves GROUP BY ALL)
SELECT p.warehouse_id, p.product_id, month, coalesce(sum(quantity) FILTER (WHERE m < month), 0) AS opening,
       coalesce(sum(quantity) FILTER (WHERE m = month AND transaction_type = 'purchase'), 0) AS purchased,
       coalesce(sum(quantity) FILTER (WHERE m = month AND transaction_type IN ('transfer_in', 'transfer_out')), 0) AS transferred,
       coalesce(sum(quantity) FILTER (WHERE m = month AND transaction_type = 'consume'), 0) AS consumed,
       coalesce(sum(quantity) FILTER (WHERE m = month AND transaction_type = 'waste'), 0) AS wasted,
       coalesce(sum(quantity) FILTER (WHERE m = month AND transaction_type NOT IN ('purchase', 'transfer_in', 'transfer_out', 'consume', 'waste')), 0) AS other,
       sum(quantity) AS closing
FROM pairs p JOIN months ON month >= first JOIN moves v ON v.warehouse_id = p.warehouse_id AND v.product_id = p.product_id AND m <= month
GROUP BY p.warehouse_id, p.product_id, month
"""

# Batches in stock at 2025-12-31 that are expired or expire within a week.
EXPIRY_ALERTS_SQL = """
WITH moves AS (SELECT DISTINCT * FROM inventory_transaction WHERE batch_number IS NOT NULL),
     batches AS (
       SELECT warehouse_id, product_id, batch_number, CAST(sum(quantity) AS DECIMAL(22,3)) AS on_hand,
              min(expiry_date) FILTER (WHERE quantity > 0) AS expiry_date
       FROM moves GROUP BY warehouse_id, product_id, batch_number)
SELECT warehouse_id, product_id, batch_number, on_hand, expiry_date,
       CAST(expiry_date - DATE '2025-12-31' AS INTEGER) AS days_left,
       CASE WHEN expiry_date < DATE '2025-12-31' THEN 'expired' ELSE 'expiring' END AS status
FROM batches
WHERE on_hand > 0 AND expiry_date IS NOT NULL AND expiry_date < DATE '2025-12-31' + INTERVAL 8 DAY
"""

# Movements after which the (warehouse, product, batch) balance is negative.
NEGATIVE_STOCK_CHECK_SQL = """
WITH moves AS (SELECT DISTINCT * FROM inventory_transaction),
     run AS (
       SELECT *, sum(quantity) OVER (PARTITION BY warehouse_id, product_id, batch_number
                                     ORDER BY transaction_time, transaction_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS on_hand_after
       FROM moves)
SELECT transaction_id, warehouse_id, product_id, batch_number, transaction_time,
       CAST(on_hand_after AS DECIMAL(22,3)) AS on_hand_after
FROM run WHERE on_hand_after < 0
"""

# Stock of each (warehouse, product) before and after every movement.
LEDGER_BEFORE_AFTER_SQL = """
WITH moves AS (SELECT DISTINCT * FROM inventory_transaction),
     run AS (
       SELECT transaction_id, warehouse_id, product_id, quantity,
              CAST(sum(quantity) OVER (PARTITION BY warehouse_id, product_id ORDER BY transaction_time, transaction_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,3)) AS quantity_after
       FROM moves)
SELECT transaction_id, warehouse_id, product_id, quantity, CAST(quantity_after - quantity AS DECIMAL(22,3)) AS quantity_before,
       quantity_after
FROM run
"""

# The twenty newest distinct movements per (warehouse, product).
LEDGER_RECENT_SQL = """
SELECT warehouse_id, product_id, CAST(rank AS INTEGER) AS rank, transaction_id, transaction_type, transaction_time,
       quantity
FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id
                                   ORDER BY transaction_time DESC, transaction_id DESC) AS rank
      FROM (SELECT DISTINCT * FROM inventory_transaction))
WHERE rank <= 20
"""

# Balances with the moving-average cost as a sequential fold over each
# (warehouse, product, batch) in (time, id) order.
INVENTORY_LEDGER_POST_SQL = """
WITH RECURSIVE moves AS (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id, batch_number
                                 ORDER BY transaction_time, transaction_id) AS rn
    FROM (SELECT DISTINCT * FROM inventory_transaction)
),
fold(warehouse_id, product_id, batch_number, rn, on_hand, avg_cost, lpp, low) AS (
    SELECT warehouse_id, product_id, batch_number, rn, CAST(quantity AS DECIMAL(22,3)), CAST(unit_cost AS DOUBLE),
           unit_cost, CAST(quantity AS DECIMAL(22,3))
    FROM moves WHERE rn = 1
    UNION ALL
    SELECT f.warehouse_id, f.product_id, f.batch_number, m.rn, f.on_hand + m.quantity,
           CASE WHEN m.quantity > 0 AND m.unit_cost IS NOT NULL THEN
                CASE WHEN f.on_hand + m.quantity = 0 THEN NULL
                     ELSE (CAST(f.on_hand AS DOUBLE) * COALESCE(f.avg_cost, 0)
                           + CAST(m.quantity AS DOUBLE) * CAST(m.unit_cost AS DOUBLE))
                          / CAST(f.on_hand + m.quantity AS DOUBLE) END
                ELSE f.avg_cost END,
           CASE WHEN m.transaction_type = 'purchase' THEN m.unit_cost ELSE f.lpp END,
           LEAST(f.low, f.on_hand + m.quantity)
    FROM fold f JOIN moves m ON m.warehouse_id = f.warehouse_id AND m.product_id = f.product_id
         AND m.batch_number IS NOT DISTINCT FROM f.batch_number AND m.rn = f.rn + 1
),
last AS (
    SELECT warehouse_id, product_id, batch_number, max(rn) AS rn, max(transaction_time) AS last_movement
    FROM moves GROUP BY ALL
)
SELECT f.warehouse_id, f.product_id, f.batch_number, f.on_hand, f.avg_cost, f.lpp AS last_purchase_price,
       l.last_movement, f.low < 0 AS ever_negative
FROM fold f JOIN last l ON l.warehouse_id = f.warehouse_id AND l.product_id = f.product_id
     AND l.batch_number IS NOT DISTINCT FROM f.batch_number AND l.rn = f.rn
"""
