"""Change logs between two snapshots of a table.

A snapshot at time T keeps, per key, the latest row exported at or before T.
Both snapshots of one table come from one aggregation by key, those of two
tables from a full outer join; row images are JSON and changed fields are found
by null-safe comparison of each column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.sources.tables import Tables

OLD_CUTOFF = "2025-06-30 23:59:59"


def compared_fields(df: DataFrame, key: str, ignore: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c != key and c not in ignore]


def snapshot_pairs(df: DataFrame, key: str, version: str, as_of: str, ignore: Sequence[str] = ()) -> DataFrame:
    """Per key its latest row at ``as_of`` (``_o``, null if it had none) and its latest row of all (``_n``).

    One pass over the table finds both."""
    row = F.struct(*compared_fields(df, key, ignore))
    at = F.struct(version)
    known = F.col(version) <= F.lit(as_of).cast(df.schema[version].dataType)
    return df.groupBy(key).agg(F.max_by(row, F.when(known, at)).alias("_o"), F.max_by(row, at).alias("_n"))


def joined_pairs(old: DataFrame, new: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """The rows ``_o`` and ``_n`` of each key in two given snapshots."""
    fields = compared_fields(new, key, ignore)
    return old.select(key, F.struct(*fields).alias("_o")).join(new.select(key, F.struct(*fields).alias("_n")), key, "full_outer")


def change_log(pairs: DataFrame, key: str) -> DataFrame:
    """INSERT / UPDATE / DELETE rows with before and after images."""
    fields = pairs.schema["_n"].dataType.names
    changed = F.filter(F.array(*[F.when(~F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}")), F.lit(c)) for c in fields]),
                       lambda x: x.isNotNull())

    def image(side: str):
        return F.when(F.col(side).isNotNull(),
                      F.to_json(F.struct(F.col(key), *[F.col(f"{side}.{c}").alias(c) for c in fields]),
                                {"ignoreNullFields": "false"}))

    out = pairs.select(
        key,
        F.when(F.col("_o").isNull(), "INSERT").when(F.col("_n").isNull(), "DELETE").otherwise("UPDATE")
        .alias("operation"),
        F.when(F.col("_o").isNotNull() & F.col("_n").isNotNull(), changed)
        .otherwise(F.array().cast("array<string>")).alias("changed_fields"),
        image("_o").alias("before_image"), image("_n").alias("after_image"))
    return out.where((F.col("operation") != "UPDATE") | (F.size("changed_fields") > 0))


def field_changes(pairs: DataFrame, key: str) -> DataFrame:
    """One row per changed field of keys present in both snapshots."""
    # Unchanged keys (most of them) are dropped on one struct comparison
    # before each pair is spread into one row per field.
    changed = pairs.where(F.col("_o").isNotNull() & F.col("_n").isNotNull() & ~F.col("_o").eqNullSafe(F.col("_n")))
    fields = changed.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("field_name"), F.col(f"_o.{c}").cast("string").alias("old_value"),
                 F.col(f"_n.{c}").cast("string").alias("new_value")) for c in pairs.schema["_n"].dataType.names])).alias("f"))
    return fields.select(key, "f.*").where(~F.col("old_value").eqNullSafe(F.col("new_value")))


# --------------------------------------------------------------------------
# jobs over a data folder


def _order_versions(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_pairs(Tables(spark, root).sales_order, "order_id", "exported_at", OLD_CUTOFF, ignore=("exported_at",))


def change_log_job(spark: SparkSession, root: str) -> DataFrame:
    return change_log(_order_versions(spark, root), "order_id")


def field_change_history_job(spark: SparkSession, root: str) -> DataFrame:
    return field_changes(_order_versions(spark, root), "order_id")


# --------------------------------------------------------------------------
# reference SQL (DuckDB) used by the tests

# Order header columns compared between the snapshots (all but the key and the export time).
ORDER_FIELDS = ("order_code", "store_id", "order_datetime", "order_type_label", "channel_label", "payment_label",
                "table_number", "guest_count", "seat_time", "leave_time", "manual_discount", "coupon_discount",
                "membership_discount", "rounding_amount", "is_group_buy", "waiter_id", "order_status", "order_note")

FIELD_CHANGE_HISTORY_SQL = f"""
WITH old AS (
    SELECT * FROM sales_order WHERE exported_at <= TIMESTAMP '{OLD_CUTOFF}'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
),
new AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1),
pairs AS (
    SELECT o.order_id, unnest([""" + ", ".join(
    f"{{'field_name': '{c}', 'old_value': CAST(o.{c} AS VARCHAR), 'new_value': CAST(n.{c} AS VARCHAR)}}"
    for c in ORDER_FIELDS) + """]) AS f
    FROM old o JOIN new n ON n.order_id = o.order_id
)
SELECT order_id, f.field_name AS field_name, f.old_value AS old_value, f.new_value AS new_value
FROM pairs WHERE f.old_value IS DISTINCT FROM f.new_value
"""
