"""Delivery and review platform day exports.

Exports arrive as text; every metric column is typed by a rule chosen from
its name (rates, amounts, counts).  Summary rows, unknown shops and bad dates
are counted per reason and dropped; the same shop, day and platform exported
again is resolved by the latest export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.functions import rules as R
from mensa.operators.dedup import keyed_merge
from mensa.session import new_output_path, table_path
from mensa.sources.tables import Tables
from mensa.streaming.sinks import UpsertSink

# Platform codes of the exports and their platform ids.
PLATFORM_IDS = {"MT": 1, "DP": 2, "DY": 3}

AMOUNT_COLUMNS = ("gmv_before_discount", "gmv_after_discount", "user_paid_amount", "platform_subsidy",
                  "consume_amount", "refund_amount")
RATE_COLUMNS = ("exposure_visit_rate", "exposure_visit_rate_search", "exposure_visit_rate_food_channel",
                "exposure_visit_rate_feed", "visit_purchase_rate", "positive_rate", "negative_reply_rate")
SCORE_COLUMNS = ("platform_star_rating",)
ID_COLUMNS = ("export_file", "row_no", "platform_code", "report_date", "platform_shop_id", "shop_name", "city",
              "exported_at")
SOURCES = ("search", "food_channel", "feed")


def count_value(text: Column) -> Column:
    """Integer from text with thousands separators; blank or bad -> 0."""
    return F.coalesce(F.regexp_replace(F.trim(text), ",", "").try_cast("bigint"), F.lit(0).cast("bigint"))


def amount_value(text: Column) -> Column:
    """DECIMAL(12,2) from text with thousands separators; blank or bad -> 0."""
    return F.coalesce(F.regexp_replace(F.trim(text), ",", "").try_cast("decimal(12,2)"),
                      F.lit(0).cast("decimal(12,2)"))


def rate_value(text: Column) -> Column:
    """'12.5%' -> 0.125, '0.125' -> 0.125, anything else -> null."""
    t = F.trim(text)
    return F.when(t.endswith("%"), F.regexp_replace(t, "%$", "").try_cast("double") / 100) \
        .otherwise(t.try_cast("double"))


def metric_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ID_COLUMNS]


def typed_metric(name: str) -> Column:
    """Type one export column by its name: score, rate, amount or count."""
    col = F.col(name)
    if name in SCORE_COLUMNS:
        return F.trim(col).try_cast("double").alias(name)
    if "rate" in name:
        return rate_value(col).alias(name)
    if name in AMOUNT_COLUMNS:
        return amount_value(col).alias(name)
    return count_value(col).alias(name)


def parse_report_date(text: Column) -> Column:
    t = F.trim(text)
    return F.coalesce(F.try_to_date(t, "yyyy-MM-dd"), F.try_to_date(t, "yyyy/MM/dd"))


def classify_rows(export: DataFrame, store: DataFrame) -> DataFrame:
    """Each export row with its store, parsed date and a reject reason (null
    when the row is imported)."""
    shops = store.where(F.col("platform_shop_id").isNotNull()).select("platform_shop_id", "store_id") \
        .dropDuplicates(["platform_shop_id"])
    rows = export.join(shops, "platform_shop_id", "left").withColumn("_date", parse_report_date(F.col("report_date")))
    digits = F.coalesce(F.col("platform_shop_id").rlike("^[0-9]+$"), F.lit(False))
    reason = (F.when(~digits, "summary_row").when(F.col("store_id").isNull(), "unknown_shop")
              .when(F.col("_date").isNull(), "bad_date"))
    return rows.withColumn("reject_reason", reason)


def platform_id(code: Column) -> Column:
    expr = None
    for k, v in PLATFORM_IDS.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    return expr.cast("int")


def load_metrics(classified: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Typed metrics, one row per (day, store, platform), last export winning."""
    ok = classified.where(F.col("reject_reason").isNull())
    typed = ok.select(F.col("_date").alias("report_date"), "store_id",
                      platform_id(F.col("platform_code")).alias("platform_id"),
                      "exported_at", "row_no", *[typed_metric(c) for c in metric_columns(classified)
                                                 if c not in ("store_id", "_date", "reject_reason")])
    return keyed_merge(current, typed, ["report_date", "store_id", "platform_id"], ["exported_at", "row_no"])


def load_report(classified: DataFrame) -> DataFrame:
    return classified.groupBy(F.coalesce("reject_reason", F.lit("imported")).alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"))


def platform_monthly_summary(metrics: DataFrame) -> DataFrame:
    sums = {
        "total_exposure": ("exposure_count", "bigint"), "total_visitors": ("visit_users", "bigint"),
        "total_gmv_before": ("gmv_before_discount", "decimal(22,2)"),
        "total_gmv_after": ("gmv_after_discount", "decimal(22,2)"),
        "total_orders": ("order_count", "bigint"), "total_buyers": ("transaction_users", "bigint"),
        "total_consumed": ("consume_amount", "decimal(22,2)"), "total_consume_count": ("consume_count", "bigint"),
        "total_refund": ("refund_amount", "decimal(22,2)"),
        "total_new_customers": ("new_customer_users", "bigint"),
        "total_old_customers": ("old_customer_users", "bigint"),
        "total_new_reviews": ("new_review_count", "bigint"),
    }
    return metrics.groupBy(F.trunc("report_date", "month").alias("report_month"), "store_id", "platform_id").agg(
        *[F.sum(src).cast(t).alias(name) for name, (src, t) in sums.items()],
        F.avg("exposure_visit_rate").alias("avg_visit_rate"),
        F.avg("positive_rate").alias("avg_positive_rate"))


def platform_funnel(metrics: DataFrame) -> DataFrame:
    per_source = metrics.select(
        F.trunc("report_date", "month").alias("report_month"), "store_id", "platform_id",
        F.explode(F.array(*[F.struct(F.lit(s).alias("source"),
                                     F.col(f"exposure_users_{s}").alias("exposure_users"),
                                     F.col(f"visit_users_{s}").alias("visit_users"),
                                     F.col(f"purchase_users_{s}").alias("purchase_users")) for s in SOURCES]))
        .alias("s")).select("report_month", "store_id", "platform_id", "s.*")
    agg = per_source.groupBy("report_month", "store_id", "platform_id", "source").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("exposure_users", "visit_users", "purchase_users")])
    return agg.withColumns({
        "visit_rate": R.pct(F.col("visit_users"), F.col("exposure_users")),
        "purchase_rate": R.pct(F.col("purchase_users"), F.col("visit_users")),
    })


# --------------------------------------------------------------------------
# jobs over a data folder


def _metrics(t: Tables) -> DataFrame:
    return load_metrics(classify_rows(t.platform_daily_export, t.dim("store")))


PLATFORM_METRIC_COLUMNS = ("report_date", "store_id", "platform_id", "exposure_count", "visit_users", "order_count",
                           "transaction_users", "gmv_before_discount", "gmv_after_discount", "refund_amount",
                           "exposure_visit_rate", "positive_rate")


def platform_metrics_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Types the exports, merges them into the lasting metrics table, of which only the months
    of the load are written anew, and writes the reject counts; returns the shown subset of the metrics."""
    t = Tables(spark, root)
    classified = classify_rows(t.platform_daily_export, t.dim("store"))
    metrics = UpsertSink(table_path(spark, "platform_daily_metrics", root), ["report_date", "store_id", "platform_id"], ["exported_at", "row_no"],
                         F.trunc("report_date", "month"))
    metrics(load_metrics(classified), 0)
    load_report(classified).write.mode("error").parquet(new_output_path(spark, "platform_load_report"))
    return metrics.read(spark).select(*PLATFORM_METRIC_COLUMNS)


def platform_monthly_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return platform_monthly_summary(_metrics(Tables(spark, root)))


def platform_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return platform_funnel(_metrics(Tables(spark, root)))


# --------------------------------------------------------------------------
# reference SQL (DuckDB) used by the tests


def _count_sql(c: str) -> str:
    return f"COALESCE(TRY_CAST(replace(trim({c}), ',', '') AS BIGINT), 0)"


def _amount_sql(c: str) -> str:
    return f"COALESCE(TRY_CAST(replace(trim({c}), ',', '') AS DECIMAL(12,2)), 0)"


def _rate_sql(c: str) -> str:
    return (f"CASE WHEN ends_with(trim({c}), '%') THEN TRY_CAST(regexp_replace(trim({c}), '%$', '') AS DOUBLE) / 100 "
            f"ELSE TRY_CAST(trim({c}) AS DOUBLE) END")


_TYPED_COLUMNS = (
    [(c, _count_sql(c)) for c in ("exposure_count", "visit_users", "order_count", "transaction_users", "consume_count",
                                  "new_customer_users", "old_customer_users", "new_review_count")]
    + [(f"{kind}_users_{s}", _count_sql(f"{kind}_users_{s}")) for kind in ("exposure", "visit", "purchase")
       for s in SOURCES]
    + [(c, _amount_sql(c)) for c in ("gmv_before_discount", "gmv_after_discount", "consume_amount", "refund_amount")]
    + [(c, _rate_sql(c)) for c in ("exposure_visit_rate", "positive_rate")])

PLATFORM_METRICS_CTES = """
shops AS (SELECT platform_shop_id, min(store_id) AS store_id FROM store WHERE platform_shop_id IS NOT NULL GROUP BY 1),
parsed AS (
    SELECT e.*, s.store_id,
           CASE e.platform_code WHEN 'MT' THEN 1 WHEN 'DP' THEN 2 WHEN 'DY' THEN 3 END AS platform_id,
           COALESCE(CAST(TRY_STRPTIME(trim(e.report_date), '%Y-%m-%d') AS DATE),
                    CAST(TRY_STRPTIME(trim(e.report_date), '%Y/%m/%d') AS DATE)) AS d
    FROM platform_daily_export e JOIN shops s ON s.platform_shop_id = e.platform_shop_id
    WHERE regexp_full_match(e.platform_shop_id, '[0-9]+')
),
metrics AS (
    SELECT d AS report_date, store_id, platform_id, """ + ", ".join(f"{expr} AS {name}" for name, expr in _TYPED_COLUMNS) + """
    FROM parsed WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d, store_id, platform_id ORDER BY exported_at DESC, row_no DESC) = 1
)
"""

PLATFORM_METRICS_LOAD_SQL = "WITH " + PLATFORM_METRICS_CTES + """
SELECT report_date, store_id, platform_id, exposure_count, visit_users, order_count, transaction_users,
       gmv_before_discount, gmv_after_discount, refund_amount, exposure_visit_rate, positive_rate
FROM metrics
"""

PLATFORM_MONTHLY_SUMMARY_SQL = "WITH " + PLATFORM_METRICS_CTES + """
SELECT CAST(date_trunc('month', report_date) AS DATE) AS report_month, store_id, platform_id,
       sum(exposure_count) AS total_exposure, sum(visit_users) AS total_visitors,
       CAST(sum(gmv_before_discount) AS DECIMAL(22,2)) AS total_gmv_before,
       CAST(sum(gmv_after_discount) AS DECIMAL(22,2)) AS total_gmv_after,
       sum(order_count) AS total_orders, sum(transaction_users) AS total_buyers,
       CAST(sum(consume_amount) AS DECIMAL(22,2)) AS total_consumed, sum(consume_count) AS total_consume_count,
       CAST(sum(refund_amount) AS DECIMAL(22,2)) AS total_refund, sum(new_customer_users) AS total_new_customers,
       sum(old_customer_users) AS total_old_customers, sum(new_review_count) AS total_new_reviews,
       avg(exposure_visit_rate) AS avg_visit_rate, avg(positive_rate) AS avg_positive_rate
FROM metrics GROUP BY ALL
"""

PLATFORM_FUNNEL_SQL = "WITH " + PLATFORM_METRICS_CTES + """,
per_source AS (
""" + "\nUNION ALL\n".join(
    f"    SELECT CAST(date_trunc('month', report_date) AS DATE) AS report_month, store_id, platform_id, '{s}' AS source, "
    f"exposure_users_{s} AS exposure_users, visit_users_{s} AS visit_users, purchase_users_{s} AS purchase_users "
    f"FROM metrics" for s in SOURCES) + """
),
agg AS (
    SELECT report_month, store_id, platform_id, source, sum(exposure_users) AS exposure_users,
           sum(visit_users) AS visit_users, sum(purchase_users) AS purchase_users
    FROM per_source GROUP BY ALL
)
SELECT *, round(CAST(visit_users AS DOUBLE) / NULLIF(exposure_users, 0) * 100, 2) AS visit_rate,
       round(CAST(purchase_users AS DOUBLE) / NULLIF(visit_users, 0) * 100, 2) AS purchase_rate
FROM agg
"""
