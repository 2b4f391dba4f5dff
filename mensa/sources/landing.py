"""Landing files: staged sales sheets and POS extracts as they arrive.

Readers take an explicit schema (no inference), rename the source headers to
the canonical columns and stamp every row with its batch, file and row
position, so a row can always be traced back to the line it came from.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Headers of a store's sales sheet and the columns they fill; a sheet needs them all.
SALES_SHEET_HEADERS = {
    "门店编码": "store_code", "销售日期": "sales_date", "产品编码": "product_code", "产品名称": "product_name", "销售数量": "sales_quantity",
    "销售额(折前)": "presales_amount", "菜品收入(折后)": "product_revenue", "菜品优惠": "product_discount",
}
SALES_AMOUNTS = ("sales_quantity", "presales_amount", "product_revenue", "product_discount")

# Headers of a store's day summary and the columns they fill.
DAILY_SHEET_HEADERS = {
    "日期": "business_date", "单量": "order_count", "人数": "guest_count", "开台数": "table_count", "平均用餐时长(分钟)": "avg_dining_minutes",
    "销售额": "presales_amount", "实收金额": "revenue", "折扣合计": "discount", "人工折扣": "manual_discount", "优惠券折扣": "coupon_discount",
    "会员折扣": "membership_discount", "抹零": "rounding_amount", "现金收入": "pay_cash", "微信收入": "pay_wechat", "支付宝收入": "pay_alipay",
    "刷卡收入": "pay_card", "会员卡收入": "pay_member_balance", "美团团购核销": "meituan_revenue", "抖音团购核销": "douyin_revenue",
}
DAILY_REQUIRED = ("business_date", "order_count", "guest_count", "presales_amount", "revenue")
# Payment methods and group-buy platforms of the day summary, as measure columns.
DAILY_PAYMENTS = ("cash", "wechat", "alipay", "card", "member_balance")
DAILY_PLATFORMS = ("meituan", "douyin")


def read_landing(spark: SparkSession, path: str, fmt: str, schema: str,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Files of one landing folder read with an explicit schema; each row
    keeps the name of its file."""
    reader = spark.read.format(fmt).schema(schema)
    for k, v in (options or {"header": "true"}).items():
        reader = reader.option(k, v)
    return reader.load(path).withColumn("source_file", F.col("_metadata.file_name"))


def ingest_sales_staging(raw: DataFrame, headers: Mapping[str, str] = SALES_SHEET_HEADERS,
                         ordinal: str = "row_ordinal", batch_id: str | None = None) -> DataFrame:
    """Rename the sheet headers to the staging schema, stamp the batch id and
    the sheet row number (data rows start on row 2, under the header).  A sheet
    that lacks one of the headers is rejected."""
    missing = [header for header in headers if header not in raw.columns]
    if missing:
        raise ValueError(f"sales sheet lacks required columns: {missing}")
    typed = {"batch_id": F.lit(batch_id or str(uuid.uuid4())), "source_row": (F.col(ordinal) + 2).cast("int"), "sales_date": F.to_date("sales_date")}
    typed |= {c: F.col(c).cast("decimal(10,2)") for c in SALES_AMOUNTS}
    return raw.withColumnsRenamed(dict(headers)).withColumns(typed).drop(ordinal)


def stage_sales_sheets(rows: DataFrame, headers: Mapping[str, str] = SALES_SHEET_HEADERS) -> tuple[DataFrame, DataFrame]:
    """Stage the rows of many sheets at once, whose headers may differ.

    ``rows`` has one row per sheet row: ``sheet``, ``sheet_row`` and ``cells``, a map
    from header to text.  Returns the staged rows, and the sheets that lack a
    required header with what is ``missing``.  Dates and numbers that can't be read become null."""
    found = rows.groupBy("sheet").agg(F.collect_set(F.array_sort(F.map_keys("cells"))).alias("headers"))
    missing = F.array_except(F.array(*[F.lit(h) for h in headers]), F.flatten("headers"))
    rejected = found.select("sheet", missing.alias("missing")).where(F.size("missing") > 0)
    text = {name: F.trim(F.col("cells")[header]) for header, name in headers.items()}
    kept = rows.join(rejected, "sheet", "left_anti").select("sheet", "sheet_row", *[c.alias(name) for name, c in text.items()])
    typed = {c: F.col(c).try_cast("decimal(10,2)") for c in SALES_AMOUNTS} | {"sales_date": F.col("sales_date").try_cast("date")}
    return kept.withColumns(typed), rejected


def ingest_daily_operations(raw: DataFrame, store_code: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a POS day summary into order, payment and group-buy measures.

    Columns come under the sheet's headers or their own names.  A sheet holds
    one store, so ``store_code`` is given with it unless the rows have one.
    A summary without all required columns is rejected; absent measures
    count as 0.  Payments and platforms become long tables (one row per
    method or platform and day)."""
    raw = raw.withColumnsRenamed(DAILY_SHEET_HEADERS)
    if store_code is not None:
        raw = raw.withColumn("store_code", F.lit(store_code))
    missing = [c for c in ("store_code", *DAILY_REQUIRED) if c not in raw.columns]
    if missing:
        raise ValueError(f"daily summary lacks required columns: {missing}")
    zero = F.lit(0).cast("decimal(12,2)")

    def measure(name: str):
        return F.coalesce(F.col(name).cast("decimal(12,2)"), zero) if name in raw.columns else zero

    base = raw.withColumn("business_date", F.to_date("business_date"))
    orders = base.select("business_date", "store_code",
                         F.coalesce(F.col("order_count").cast("int"), F.lit(0)).alias("order_count"),
                         F.coalesce(F.col("guest_count").cast("int"), F.lit(0)).alias("guest_count"),
                         measure("presales_amount").alias("presales_amount"), measure("revenue").alias("revenue"), measure("discount").alias("discount"))
    payments = base.select("business_date", "store_code", F.explode(F.array(*[
        F.struct(F.lit(m).alias("payment_method"), measure(f"pay_{m}").alias("amount")) for m in DAILY_PAYMENTS
    ])).alias("p")).select("business_date", "store_code", "p.*")
    def platform(p: str):
        orders_col = (F.coalesce(F.col(f"{p}_orders").cast("int"), F.lit(0)) if f"{p}_orders" in raw.columns
                      else F.lit(0))
        return F.struct(F.lit(p).alias("platform_type"), orders_col.alias("orders"),
                        measure(f"{p}_revenue").alias("revenue"))

    groupbuy = base.select("business_date", "store_code",
                           F.explode(F.array(*[platform(p) for p in DAILY_PLATFORMS])).alias("g")
                           ).select("business_date", "store_code", "g.*")
    return orders, payments, groupbuy


def ingest_order_detail(rows: DataFrame, order_key: str = "order_code", row_no: str = "row_no",
                        header_columns: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Flat POS rows (one per item, header fields repeated) into order
    headers — the first row of each order — and the item rows."""
    cols = [c for c in (header_columns or rows.columns) if c not in (order_key, row_no)]
    headers = (rows.groupBy(order_key).agg(F.min_by(F.struct(*cols), F.col(row_no)).alias("h"))
               .select(order_key, "h.*"))
    return headers, rows
